"""DataFrame -> DataFrame operators: star schema, reports, checks, payments, keys."""

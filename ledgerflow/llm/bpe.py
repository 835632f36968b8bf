"""Byte-level BPE as a finite-state transducer, with streaming decoding.

The merge ranks are compiled into a transducer that reads a piece of text byte by byte. Several readings of the
last bytes can still be open; tokens are emitted once all open readings agree on them, so the lookahead is bounded.
States are determinised when a text first needs them.
"""

from __future__ import annotations

import base64
import codecs
import gc
import os
from array import array
from collections.abc import Iterator
from math import inf

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.arrays import byte_slices, release_memory, word_codes
from ledgerflow.llm.corpus import limit_batches, read_table

# The published split pattern of this vocabulary: contractions, words, numbers, signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MAX_STATES = 150_000
MAX_STRETCHES = 300_000
WINDOW = 4096  # bytes of one piece after which its certain tokens are emitted
# A blank at an end of the text or beside other white space, or the sign that marks cuts.
UNEVEN_BLANK = r"(?:^|[\s\x0b\x1c-\x1f\x{85}\p{Z}]) | (?:[\s\x0b\x1c-\x1f\x{85}\p{Z}]|$)|\x00"
START = ((-1, 0),)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a rank file: one base64 token and its rank a line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class State(dict):
    """A state of the transducer: for each next byte the next state and the token that ends there.

    ``readings`` are (last token, node of the bytes begun since) for every way in which the text may go on.
    """

    __slots__ = ("machine", "readings")

    def __missing__(self, byte: int) -> tuple[State, int]:
        self[byte] = move = self.machine.determinise(self.readings, byte)
        return move


class MergeTransducer:
    """Turns bytes into token ids as repeated merging of the lowest-ranked pair would.

    A sequence of tokens is that result exactly if every two neighbours are stable: merging their joint bytes
    gives the same two tokens. So the text up to any byte has one last token, which each move puts out, and a
    token is final as soon as all open readings lead back to it.
    """

    def __init__(self, ranks: dict[bytes, int], max_states: int = MAX_STATES):
        self.max_states = max_states
        self.ranks, self.tokens = ranks, {rank: token for token, rank in ranks.items()}
        self.sizes = {rank: len(token) for token, rank in ranks.items()}
        begun = {token[:n] for token in ranks for n in range(1, len(token))}
        nodes = {bytes_: n for n, bytes_ in enumerate([b"", *begun])}
        self.depths = list(map(len, nodes))
        self.children = {nodes[x[:-1]] << 8 | x[-1]: (nodes.get(x), ranks.get(x)) for x in begun | ranks.keys()}
        self.stable: dict[int, bool] = {}
        self.spines: dict[tuple[int, int], list[int]] = {}
        self.states: dict[tuple, State] = {}
        self.start = self._state(START)

    def __reduce__(self):
        return MergeTransducer, (self.ranks, self.max_states)

    def encode(self, piece: bytes) -> list[int]:
        whole = self.ranks.get(piece)
        if whole is not None:
            return [whole]
        state, ends, out = self.start, [], []
        for at in range(0, len(piece), WINDOW):
            if at:
                out += self._settle(ends, state)
            for byte in piece[at:at + WINDOW]:
                state, token = state[byte]
                ends.append(token)
        return out + self._read_back(ends, len(ends))

    def _read_back(self, ends: list[int], at: int) -> list[int]:
        """The tokens up to ``at``, given the last token at each byte."""
        tokens, sizes = [], self.sizes
        while at:
            token = ends[at - 1]
            tokens.append(token)
            at -= sizes[token]
        tokens.reverse()
        return tokens

    def _settle(self, ends: list[int], state: State) -> list[int]:
        """Take the tokens that all open readings share off ``ends``."""
        starts = {len(ends) - self.depths[node] for _, node in state.readings}
        while len(starts) > 1:
            latest = max(starts)
            starts.remove(latest)
            starts.add(latest - self.sizes[ends[latest - 1]])
        shared = starts.pop()
        tokens = self._read_back(ends, shared)
        del ends[:shared]
        return tokens

    def determinise(self, readings: tuple, byte: int) -> tuple[State, int]:
        """The state after ``byte``, made when a text first needs it, and the token that ends there."""
        after, ended, children, stable = [], None, self.children, self.stable
        for reading in readings:
            move = children.get(reading[1] << 8 | byte)
            if move is None:
                continue
            longer, token = move
            if longer is not None:
                after.append((reading[0], longer))
            if ended is None and token is not None:
                follows = stable.get(reading[0] << 32 | token)
                if self._follows(reading[0], token) if follows is None else follows:
                    ended = token
        after.append((ended, 0))
        return self._state(tuple(after)), ended

    def _state(self, readings: tuple) -> State:
        state = self.states.get(readings)
        if state is None:
            if len(self.states) > self.max_states:
                self.forget()
            state = self.states[readings] = State()
            state.machine, state.readings = self, readings
        return state

    def forget(self) -> None:
        """Free all states but the first. They point at each other, so they must be emptied first."""
        for state in self.states.values():
            state.clear()
        self.states = {START: self.start}

    def _follows(self, last: int, token: int) -> bool:
        """Whether ``token`` may come after ``last`` (-1: at the start of a piece)."""
        if len(self.stable) > self.max_states:
            self.stable.clear()
        first = self._spine(token, 0)
        stable = bool(first) if last < 0 else self._stable(self._spine(last, 1), first)
        self.stable[last << 32 | token] = stable
        return stable

    def _stable(self, left: list[int], right: list[int]) -> bool:
        """Whether no merge crosses the border of two neighbours while both are built up along their spines."""
        i, j = 0, 0
        while left and right:
            crossing = self.ranks.get(self.tokens[left[i]] + self.tokens[right[j]], inf)
            next_left = left[i + 1] if i + 1 < len(left) else inf
            next_right = right[j + 1] if j + 1 < len(right) else inf
            if crossing < next_left and crossing <= next_right and crossing < inf:
                return False
            if next_left == next_right == inf:
                return True
            if next_left <= next_right:
                i += 1
            else:
                j += 1
        return False

    def _spine(self, token: int, side: int) -> list[int]:
        """The tokens that touch the left (0) or right (1) end of a token while it is merged, smallest first.

        Empty if merging the token's bytes does not give the token.
        """
        known = self.spines.get((token, side))
        if known is None:
            parts = [bytes((b,)) for b in self.tokens[token]]
            known = [self.ranks[parts[-side]]]
            while len(parts) > 1:
                rank, at = min((self.ranks.get(a + b, inf), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
                if rank == inf:
                    known = []
                    break
                parts[at:at + 2] = [parts[at] + parts[at + 1]]
                if self.ranks[parts[-side]] != known[-1]:
                    known.append(self.ranks[parts[-side]])
            self.spines[token, side] = known
        return known


class TextEncoder:
    """Token ids of whole texts.

    No piece reaches across a single blank between two other characters. So texts are cut before such blanks, and
    every distinct stretch is encoded once; the memory of stretches is bounded and serves all tasks of a worker.
    ``memory`` scales its bound and that of the transducer's states: less memory costs time, not results.
    """

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, memory: float = 1.0):
        self.ranks, self.pattern, self.memory = ranks, pattern, memory
        self.max_stretches = int(memory * MAX_STRETCHES)
        self.transducer = MergeTransducer(ranks, int(memory * MAX_STATES))
        self.pieces = regex.compile(pattern).findall
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def __reduce__(self):
        return TextEncoder, (self.ranks, self.pattern, self.memory)

    def __del__(self):
        self.forget()
        del self.transducer.start, self.transducer.states

    def forget(self) -> None:
        """Free what past texts taught; later texts are encoded alike, after learning it anew."""
        self.known, self.older = {}, {}
        self.transducer.forget()
        self.transducer.stable.clear()

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        uneven = pc.match_substring_regex(texts, UNEVEN_BLANK)
        cut = pc.replace_substring(pc.if_else(uneven, "", texts), " ", "\0 ")
        owner, codes, stretches = word_codes(pc.split_pattern(cut, "\0"))
        ids = list(map(self._stretch, stretches.to_pylist()))
        flat = np.frombuffer(b"".join(ids), np.int32)
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        first, count = (np.cumsum(sizes) - sizes)[codes], sizes[codes]
        values = flat[np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)]
        ends = np.cumsum(np.bincount(owner, count, len(texts))).astype(np.int64)
        lists = np.split(values, ends[:-1])
        for i in np.flatnonzero(uneven.to_numpy(zero_copy_only=False)):
            lists[i] = np.frombuffer(b"".join(map(self._stretch, self.pieces(texts[i].as_py()))), np.int32)
        return lists

    def _stretch(self, stretch: str) -> bytes:
        """The ids of a stretch as 32-bit numbers."""
        ids = self.known.get(stretch)
        if ids is None:
            ids = self.older.get(stretch)
            if ids is None:
                encode = self.transducer.encode
                pieces = self.pieces(stretch)
                ids = encode(pieces[0].encode()) if len(pieces) == 1 else [i for p in pieces for i in encode(p.encode())]
                ids = array("i", ids).tobytes()
            if len(self.known) > self.max_stretches:
                self.known, self.older = {}, self.known
            if len(stretch) < 64:
                self.known[stretch] = ids
        return ids


class TokenDecoder:
    """Texts of token ids; ids that are not in the vocabulary are an error."""

    def __init__(self, tokens: dict[int, bytes]):
        sizes = np.zeros(max(tokens, default=-1) + 1, np.int64)
        for token, bytes_ in tokens.items():
            sizes[token] = len(bytes_)
        self.sizes, self.starts = sizes, np.cumsum(sizes) - sizes
        self.bytes = np.frombuffer(b"".join(tokens[token] for token in sorted(tokens)), np.uint8)

    def decode(self, ids: np.ndarray, step: int = 1 << 16) -> Iterator[str]:
        """Text of a token stream, as soon as it is certain: a character cut by the end of a step waits for the rest.

        Bytes that are no valid UTF-8 become replacement characters.
        """
        machine = codecs.getincrementaldecoder("utf-8")("replace")
        for at in range(0, len(ids), step):
            run = ids[at:at + step]
            sizes = self.sizes[run]
            places = np.repeat(self.starts[run] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            yield machine.decode(self.bytes[places].tobytes(), final=at + step >= len(ids))


def tokenizer(spark: SparkSession, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, texts_back: bool = True,
              memory: float = 1.0, stay_warm: bool = True):
    """A column function: struct (ids, decoded), the token ids of a text and the text that they decode to.

    Null and empty texts have no ids and decode to the empty text. Both directions run in one pass, so ids do not
    travel back to be decoded. With ``texts_back`` off the struct is (ids, exact): texts are compared where they are
    decoded, and only whether they agree is returned. With ``stay_warm`` a worker keeps what it learnt for its next
    tasks; without, it frees that at the end of each task, for jobs in which other stages need the memory.
    """
    limit_batches(spark)
    shared = spark.sparkContext.broadcast(TextEncoder(ranks, pattern, memory))

    @F.arrow_udf("struct<ids array<int>, decoded string>" if texts_back else "struct<ids array<int>, exact boolean>")
    def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        coder = shared.value
        decode = TokenDecoder(coder.transducer.tokens).decode
        gc.freeze()  # the coder's tables are here to stay: spare the collector from walking them
        for batch in texts:
            for part in byte_slices(batch, release=False):  # each is put out by itself, so no whole batch of results is held
                gc.disable()  # encoding adds many states and no garbage
                ids = coder.encode(part)
                gc.enable()
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                decoded = pa.array(["".join(decode(row)) for row in ids], pa.string())
                back = (decoded, "decoded") if texts_back else (pc.equal(decoded, part), "exact")
                yield pa.StructArray.from_arrays([lists, back[0]], ["ids", back[1]])
        if not stay_warm:
            coder.forget()
        release_memory()

    return encode.asNondeterministic()  # keeps the optimizer from encoding once for each use of the result


def tokenize(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Encode every whole text and decode it again: doc_id, ids, decoded. Repeated rows are encoded each."""
    tokens = tokenizer(docs.sparkSession, ranks)
    return docs.select("doc_id", tokens("text").alias("tokens")).select("doc_id", "tokens.ids", "tokens.decoded")


def token_digests(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, and digests of its ids and of the text they decode to."""
    ranks = read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    tokens = tokenize(read_table(spark, data_dir, "documents"), ranks)
    return tokens.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                         F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                         F.sha2("decoded", 256).alias("decoded_sha256"))

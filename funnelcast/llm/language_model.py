"""Language-model scores by prediction by partial matching over bytes.

A trie counts which byte follows each context of up to six bytes in the training texts.  A
byte never seen after the longest context escapes to the next shorter one, with the chance
of new bytes estimated from how many different ones the context had (absolute discount), and
bytes that the longer context already ruled out are excluded there.  A shorter context counts
a byte once for each longer one it followed, as it is only asked where those fail.  Excluded
mass only depends on the context escaped from, so the whole trie becomes lookup tables, and a
text's score is the sum of one table entry per byte.

Texts are read as lower-case words with single spaces and an end mark.  Every string of the
training texts counts, however rare, so the trie grows with them and is never held in one
place: its strings are dealt out by the last ``TAIL`` bytes of their context.  The distinct
strings of each block of texts visit the groups that can score them.  Only the scores return,
in the order of the strings, which the block finds again in its texts.  Only strings of up to
``TAIL`` bytes go to every task.  For comparison each text also gets the score of a smoothed
word model, whose words are dealt out and looked up in the same way.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema
from pyspark.sql.types import StructType

from funnelcast.llm.common import words_of
from funnelcast.session import checkpointed, new_work_dir, ship_package

ORDER = 6
END = b"\n"
#: Taken off every count; the sum over a context's bytes is its chance of a new one.
DISCOUNT = 0.3
#: Strings whose contexts end in the same bytes are kept together; there are at most 2^16 strings of this length.
TAIL = 2
#: Texts and bytes of text handled at a time: a text's place in its piece fits into the byte that a code leaves free.
PIECE_TEXTS = 256
PIECE_BYTES = 1_000_000
#: Bytes of text scored together, and entries gathered before they are summed up.
BLOCK_BYTES = 32_000_000
MERGE_ENTRIES = 3_000_000


def context_codes(bodies: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For every byte of the ended texts the code of it and the ``ORDER`` bytes before it; and each text's first position."""
    data = b"".join([END * 8, *bodies])
    codes = np.ndarray(len(data) - 8, ">u8", data, 1, (1,)).astype(np.uint64) & _mask(ORDER + 1)
    ends = np.flatnonzero(np.frombuffer(data, np.uint8, offset=8) == END[0]) + 1
    starts = np.concatenate([[0], ends[:-1]])
    before = np.uint64(int.from_bytes(END * (ORDER + 1)))
    for i in range(ORDER - 1):  # what stands before a text's start is no context
        at, own = starts[ends - starts > i] + i, _mask(i + 2)
        codes[at] = codes[at] & own | before & ~own
    return codes, starts


def _pieces(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """The rows of a batch, whose last column is the text, in slices of at most ``PIECE_TEXTS`` and about ``PIECE_BYTES``."""
    ends, start = np.cumsum(pc.fill_null(pc.binary_length(batch.column(batch.num_columns - 1)), 0).to_numpy(), dtype=np.int64), 0
    while start < batch.num_rows:
        full = int(np.searchsorted(ends, (ends[start - 1] if start else 0) + PIECE_BYTES)) + 1
        end = min(start + PIECE_TEXTS, full, batch.num_rows)
        yield batch.slice(start, end - start)
        start = end


def words_in(lines: bytes) -> tuple[pa.Array, np.ndarray]:
    """The words of lines, each with the space after it, and the ends; and the place of each end."""
    data = np.frombuffer(lines, np.uint8)
    last = np.flatnonzero((data == ord(" ")) | (data == END[0]))
    offsets = np.concatenate([[0], last + 1]).astype(np.int32)
    words = pa.Array.from_buffers(pa.binary(), len(last), [None, pa.py_buffer(offsets), pa.py_buffer(lines)])
    return words, np.flatnonzero(data[last] == END[0])


def codes_in(lines: bytes) -> tuple[np.ndarray, np.ndarray]:
    """``context_codes`` of the texts in lines."""
    return context_codes([lines.replace(b" " + END, END)])


def squeezed(values: np.ndarray) -> bytes:
    """Numbers compressed byte by byte, as their high bytes are much alike."""
    return zlib.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1)


def expanded(data: bytes, kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(zlib.decompress(data), np.uint8).reshape(size, -1).T).view(kind).ravel()


def pack(codes: np.ndarray) -> bytes:
    """Sorted codes as compressed differences, which are small."""
    return squeezed(np.diff(codes, prepend=np.uint64(0)))


def unpack(data: bytes) -> np.ndarray:
    return np.cumsum(expanded(data, np.uint64), dtype=np.uint64)


def merged(parts: Iterable[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """The distinct codes of all parts in order, with the sums of their counts."""
    held = [(np.zeros(0, np.uint64), np.zeros(0, np.uint32))]

    def summed() -> tuple[np.ndarray, np.ndarray]:
        codes = np.concatenate([part[0] for part in held])
        order = np.argsort(codes)
        codes, counts = codes[order], np.concatenate([part[1] for part in held])[order]
        first = np.flatnonzero(np.diff(codes, prepend=~codes[:1]))
        return codes[first], np.add.reduceat(counts, first, dtype=np.int64) if len(first) else counts

    for part in parts:
        held.append(part)
        if sum(len(codes) for codes, _ in held) > max(MERGE_ENTRIES, 2 * len(held[0][0])):
            held = [summed()]
    return summed()


def distinct(pieces: list[bytes], counted: bool = False) -> tuple[np.ndarray, np.ndarray | None, pa.Array, np.ndarray]:
    """The distinct strings and words of pieces of lines, both in order and followed by their counts (of strings on demand)."""
    some = (np.concatenate([codes_in(lines)[0] for lines in few]) for few in batched(pieces, 4))
    parts = (np.unique(few, return_counts=True) for few in some)
    if counted:
        codes, counts = merged(parts)
    else:
        codes, counts = np.unique(np.concatenate([part[0] for part in parts]), return_counts=True)[0], None
    words, n = words_in(b"".join(pieces))[0].value_counts().flatten()
    order = pc.sort_indices(words)
    return codes, counts, words.take(order), n.take(order).to_numpy()


def dealt(codes: np.ndarray, words: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The places of the codes and words of each of 256 groups: codes by the last ``TAIL`` bytes of the context."""
    tails = (codes >> np.uint64(8)) & _mask(TAIL)
    by_code = ((tails * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(56)).astype(np.uint8)
    by_word = np.array([zlib.crc32(word) & 255 for word in words.to_pylist()], np.uint8)
    places = [np.split(np.argsort(x, kind="stable"), np.cumsum(np.bincount(x, minlength=256))[:-1]) for x in (by_code, by_word)]
    for group, (own_codes, own_words) in enumerate(zip(*places, strict=True)):
        if len(own_codes) or len(own_words):
            yield group, own_codes, own_words


_STRINGS = {"group": pa.int32(), "codes": pa.binary(), "words": pa.binary(), "counts": pa.binary(), "word_counts": pa.binary()}
_TEXTS = pa.schema({"texts": pa.binary(), "block": pa.int64()} | _STRINGS)
_TRAINED = pa.schema(_STRINGS | {"n_tokens": pa.int64(), "n_words": pa.int64()})
_SCORED = pa.schema({"block": pa.int64(), "group": pa.int32(), "scores": pa.binary(), "n": pa.binary()})


def _blocks(for_training: bool) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each block's distinct strings and words by group: for training with their counts, else beside the rows, with their words as lines."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, size, pieces = TaskContext.get().partitionId() << 32, 0, []

        def strings() -> pa.RecordBatch:
            codes, counts, words, word_counts = distinct(pieces, counted=for_training)
            rows = []
            for group, own, own_words in dealt(codes, words):
                row = {"block": block, "group": group, "codes": pack(codes[own])}
                row["words"] = zlib.compress(b"".join(words.take(pa.array(own_words)).to_pylist()), 1)
                if for_training:
                    row |= {"counts": squeezed(counts[own]), "word_counts": squeezed(word_counts[own_words])}
                rows.append(row)
            return pa.RecordBatch.from_pylist(rows, schema=_TEXTS)

        for batch in batches:
            for piece in _pieces(batch):
                lines = [b" ".join([*words_of(text), END]) for text in piece.column(piece.num_columns - 1).to_pylist()]
                pieces.append(b"".join(lines))
                size += len(pieces[-1])
                if not for_training:
                    table = pa.table({"kept": piece.column(0), "lines": pa.array(lines, pa.binary())})
                    sink = pa.BufferOutputStream()
                    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3))) as out:
                        out.write_table(table)
                    yield pa.RecordBatch.from_pylist([{"texts": sink.getvalue().to_pybytes(), "block": block}], schema=_TEXTS)
                if size >= BLOCK_BYTES:
                    yield strings()
                    block, size, pieces = block + 1, 0, []
        if pieces:
            yield strings()

    return run


def _sum_up(parts: pa.Table) -> pa.Table:
    """One group's training strings and words with their counts in all blocks."""
    rows = parts.select(["codes", "counts", "words", "word_counts"]).to_pylist()
    codes, counts = merged((unpack(row["codes"]), expanded(row["counts"], np.int64)) for row in rows)
    words = [pa.table({"word": words_in(zlib.decompress(row["words"]))[0], "n": expanded(row["word_counts"], np.int64)}) for row in rows]
    total = pa.concat_tables(words).group_by("word", use_threads=False).aggregate([("n", "sum")])
    n = total["n_sum"].to_numpy()
    row = {"group": parts["group"][0].as_py(), "codes": pack(codes), "counts": squeezed(counts)}
    row |= {"words": zlib.compress(b"".join(total["word"].to_pylist()), 1), "word_counts": squeezed(n)}
    row |= {"n_tokens": int(n.sum()), "n_words": len(n)}
    return pa.Table.from_pylist([row], schema=_TRAINED)


@dataclass(frozen=True)
class Trie:
    """Sorted byte strings by length with their log counts, and per context the logs that scoring needs."""

    strings: list[np.ndarray]
    log_counts: list[np.ndarray]
    contexts: list[np.ndarray]
    #: Per context: log total and log escape when first used; the same after an escape from it.
    logs: list[np.ndarray]
    log_unseen: float

    def score(self, codes: np.ndarray) -> np.ndarray:
        """log10 probability of the last byte of each code after the bytes before it."""
        total = np.zeros(len(codes))
        left = np.arange(len(codes))
        escaped = np.full(len(codes), -1)  # place of the context last escaped from, one byte longer
        for order in range(ORDER, -1, -1):
            if not len(left):
                return total
            own = codes[left]
            known, at = _find(self.contexts[order], (own >> np.uint64(8)) & _mask(order))
            seen, place = _find(self.strings[order], own & _mask(order + 1))
            first = escaped[left] < 0
            longer = self.logs[order + 1] if order < ORDER else self.logs[order]
            here = np.where(first[:, None], self.logs[order][at, :2], longer[escaped[left], 2:])
            done = seen & known
            total[left] += np.where(
                done, self.log_counts[order][place] - here[:, 0], np.where(known | ~first, here[:, 1], 0.0)
            )
            escaped[left] = np.where(known, at, -1)
            left = left[~done]
        total[left] += self.log_unseen
        return total


def _mask(length: int) -> np.uint64:
    return np.uint64((1 << (8 * length)) - 1)


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each key is in the sorted table, and where (0 if not)."""
    if not len(table):
        return np.zeros(len(keys), bool), np.zeros(len(keys), np.int64)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    found = table[at] == keys
    return found, np.where(found, at, 0)


def string_counts(codes: np.ndarray, counts: np.ndarray, shortest: int = 1) -> list[tuple[np.ndarray, np.ndarray]]:
    """Strings of each length from ``shortest`` up (codes, counts), from the distinct longest ones.

    The longest count occurrences, the others once for every byte that stood before them.
    """
    strings = [(codes, counts.astype(float))]
    for length in range(ORDER, shortest - 1, -1):
        codes, n = np.unique(codes & _mask(length), return_counts=True)
        strings.append((codes, n.astype(float)))
    return strings[::-1]


def build_trie(strings: list[tuple[np.ndarray, np.ndarray]]) -> Trie:
    """Tables from all strings (codes, counts by length 1 up) that share their contexts' last bytes."""
    log = lambda x: np.log10(np.maximum(x, 1e-300))
    filled = lambda table: table if len(table) else np.zeros((1, *table.shape[1:]))  # place 0 stands for strings not found
    contexts, logs = [], []
    for order, (codes, counts) in enumerate(strings):
        nodes, parent = np.unique(codes >> np.uint64(8), return_inverse=True)
        totals, distinct = np.bincount(parent, counts, len(nodes)), np.bincount(parent, minlength=len(nodes))
        columns = [log(totals), log(DISCOUNT * distinct / np.maximum(totals, 1))]
        if order:
            shorter, short_counts = strings[order - 1]
            short_nodes, short_totals, short_distinct = contexts[-1]
            _, up = _find(short_nodes, nodes & _mask(order - 1))
            _, short = _find(shorter, codes & _mask(order))
            rest = short_totals[up] - np.bincount(parent, short_counts[short], len(nodes))
            new = DISCOUNT * (short_distinct[up] - distinct)
            columns += [log(rest), np.where(rest > 0, log(new / np.maximum(rest, 1)), 0.0)]
        else:
            columns += [np.zeros(len(nodes))] * 2
        contexts.append((nodes, totals, distinct))
        logs.append(filled(np.stack(columns, axis=1)))
    return Trie(
        [codes for codes, _ in strings],
        [filled(log(counts - DISCOUNT)) for _, counts in strings],
        [nodes for nodes, _, _ in contexts],
        logs,
        -float(np.log10(max(1, 256 - len(strings[0][0])))),
    )


def _beginnings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct strings one byte longer than ``TAIL`` in each batch of packed codes."""
    for batch in batches:
        found = [np.unique(unpack(codes.as_py()) & _mask(TAIL + 1), return_counts=True)[0] for codes in batch.column("codes")]
        codes = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_counts=True)[0]
        yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64))], names=["code"])


def short_strings(packed: DataFrame) -> list[tuple[np.ndarray, np.ndarray]]:
    """All strings of up to ``TAIL`` bytes with their counts, by length."""
    longer = packed.select("codes").mapInArrow(_beginnings, "code long").distinct()
    rows = longer.groupBy(F.col("code").bitwiseAND((1 << 8 * TAIL) - 1).alias("code")).count().collect()
    rows.sort()
    codes = np.array([row[0] for row in rows], np.uint64)
    strings = [(codes, np.array([row[1] for row in rows], float))]
    for length in range(TAIL - 1, 0, -1):
        codes, n = np.unique(codes & _mask(length), return_counts=True)
        strings.append((codes, n.astype(float)))
    return strings[::-1]


def _group_scorer(short: list[tuple[np.ndarray, np.ndarray]]) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Scores the blocks' strings and counts their words; each group's training counts come before them and have no block."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group = None
        for few in (batch.slice(at, 100) for batch in batches for at in range(0, batch.num_rows, 100)):
            rows = []
            for row in few.to_pylist():
                if row["group"] != group:
                    group, known = row["group"], row["block"] is None
                    codes, counts = (unpack(row["codes"]), expanded(row["counts"], np.int64)) if known else merged([])
                    trie = build_trie(short + string_counts(codes, counts, TAIL + 1))
                    vocabulary = words_in(zlib.decompress(row["words"]) if known else b"")[0]
                    word_counts = np.append(expanded(row["word_counts"], np.int64) if known else [], 0).astype(np.int64)
                if row["block"] is None:
                    continue
                words = words_in(zlib.decompress(row["words"]))[0]
                found = pc.fill_null(pc.index_in(words, value_set=vocabulary), -1).to_numpy()
                scores = trie.score(unpack(row["codes"])).astype(np.float32)
                rows.append({"block": row["block"], "group": group, "scores": squeezed(scores), "n": squeezed(word_counts[found])})
            yield pa.RecordBatch.from_pylist(rows, schema=_SCORED)

    return run


def _text_scores(lines: bytes, codes: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Sums of the scores of each text's strings; ``codes`` has all of them in order."""
    own, starts = codes_in(lines)
    lengths = np.diff(starts, append=len(own))
    own = own << np.uint64(8) | np.repeat(np.arange(len(starts), dtype=np.uint64), lengths)
    own.sort()
    strings = own >> np.uint64(8)
    first = np.flatnonzero(np.diff(strings, prepend=~strings[:1]))
    each = np.repeat(scores[np.searchsorted(codes, strings[first])], np.diff(first, append=len(own)))
    return np.bincount((own & np.uint64(255)).astype(np.int64), each, len(starts))


def _block_scorer(schema: pa.Schema) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Per text: tokens, those known, the word model's sum over their counts, and the trie score."""

    def run(rows: pa.Table, scored: pa.Table) -> pa.Table:
        kept, pieces = [], []
        for value in rows.column("texts"):
            table = pa.ipc.open_stream(value.as_buffer()).read_all()
            kept.append(table.select(["kept"]))
            pieces.append(b"".join(table["lines"].to_pylist()))
        codes, _, words, _ = distinct(pieces)
        scores, counts = np.zeros(len(codes)), np.zeros(len(words), np.int64)
        came = {row["group"]: row for row in scored.to_pylist()}
        for group, own, own_words in dealt(codes, words):
            scores[own] = expanded(came[group]["scores"], np.float32)
            counts[own_words] = expanded(came[group]["n"], np.int64)
        tokens, ends = words_in(b"".join(pieces))
        n = counts[pc.index_in(tokens, value_set=words).to_numpy()]
        starts = np.concatenate([[0], ends[:-1] + 1])
        made = {
            "n_tokens": ends + 1 - starts,
            "n_known": np.add.reduceat(n > 0, starts, dtype=np.int64),
            "word_score": np.add.reduceat(np.log10(n + 0.5), starts),
            "score": np.concatenate([_text_scores(lines, codes, scores) for lines in pieces]),
        }
        columns = [pa.concat_tables(kept)["kept"], *(pa.array(made[name]) for name in schema.names[1:])]
        return pa.Table.from_arrays(columns, schema=schema)

    return run


def score_texts(docs: DataFrame, training: DataFrame, keep: list[str]) -> DataFrame:
    """Scores every document's text by a trie and a word model of the ``training`` texts.

    Returns the ``keep`` columns, ``n_tokens`` (words and the end), ``n_known`` (seen in
    training), ``train_tokens``, ``base_score`` (word model with half a count added) and
    ``score`` (trie), both as log10 probability.  Null texts count as empty.
    """
    spark = docs.sparkSession
    ship_package(spark)
    text = F.col("text").cast("string").alias("text")
    counted = training.select(text).mapInArrow(_blocks(for_training=True), from_arrow_schema(_TEXTS)).drop("texts", "block")
    trained = checkpointed(counted.groupBy("group").applyInArrow(_sum_up, from_arrow_schema(_TRAINED)))
    tokens, words = trained.agg(F.coalesce(F.sum("n_tokens"), F.lit(0)), F.coalesce(F.sum("n_words"), F.lit(0))).first()

    rows = docs.select(F.struct(*keep).alias("kept"), text)
    folder = new_work_dir(spark, "text-blocks")
    rows.mapInArrow(_blocks(for_training=False), from_arrow_schema(_TEXTS)).drop("counts", "word_counts").write.parquet(folder)
    blocks = spark.read.schema(from_arrow_schema(_TEXTS)).parquet(folder)
    scored = (
        trained.drop("n_tokens", "n_words")
        .withColumn("block", F.lit(None).cast("long"))
        .unionByName(blocks.where("group is not null").drop("texts"), allowMissingColumns=True)
        .repartition("group")
        .sortWithinPartitions("group", F.col("block").asc_nulls_first())
        .mapInArrow(_group_scorer(short_strings(trained)), from_arrow_schema(_SCORED))
    )
    made = StructType.fromDDL("n_tokens long, n_known long, word_score double, score double")
    out = StructType([*StructType().add("kept", rows.schema["kept"].dataType), *made])
    texts = blocks.where("group is null").select("block", "texts")
    each = float(np.log10(tokens + 0.5 * (words + 1)))
    return (
        texts.groupBy("block")
        .cogroup(scored.groupBy("block"))
        .applyInArrow(_block_scorer(to_arrow_schema(out)), out)
        .select(
            "kept.*",
            "n_tokens",
            "n_known",
            F.lit(tokens).cast("long").alias("train_tokens"),
            (F.col("word_score") - F.col("n_tokens") * each).alias("base_score"),
            "score",
        )
    )

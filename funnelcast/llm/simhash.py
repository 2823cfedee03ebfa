"""Near-duplicate groups from SimHash fingerprints, found by meet-in-the-middle ball hashing.

A fingerprint has 64 bits; a bit is set when more than half of the shingle hashes set it.
Two fingerprints at most three bits apart differ by at most one bit in one of their halves.
So each emits, for both halves, the variants of the half within one bit: fingerprints that
can be linked meet on a variant, and the full distance of each meeting pair is then checked.

Only distinct fingerprints are compared, so copies cost nothing.  A variant shared by very
many fingerprints is not paired out: its members also emit the ball around the other half.
Whatever meets at a point that one member is within one bit of is within three bits of that
member, so linking every such meeting to its smallest member finds the same groups.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from funnelcast.llm.common import per_text, words_of
from funnelcast.llm.components import connected_components
from funnelcast.session import checkpointed

HALF = 0xFFFFFFFF
MAX_DISTANCE = 3


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of the word shingles of a text, repeats included; 0 without words."""
    words = words_of(text)
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words])
    starts = np.concatenate([[0], ends[:-1]])
    if len(words) > shingle_words:
        starts, ends = starts[: 1 - shingle_words or None], ends[shingle_words - 1 :]
    else:
        starts, ends = starts[:1], ends[-1:]
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b], 42) for a, b in zip(starts.tolist(), (ends - 1).tolist(), strict=True)])
    bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
    return int.from_bytes(np.packbits(bits.sum(axis=0, dtype=np.int32) * 2 > len(bits)).tobytes(), "big")


def fingerprints(docs: DataFrame, keep: list[str], shingle_words: int = 3) -> DataFrame:
    """The ``keep`` columns and the ``fingerprint`` (as a signed long) of every document."""

    def run(texts: list[str | None]) -> dict[str, np.ndarray]:
        made = np.array([fingerprint(text, shingle_words) for text in texts], dtype=np.uint64)
        return {"fingerprint": made.view(np.int64)}

    return per_text(docs, keep, run, "fingerprint long")


def near_links(prints: DataFrame, max_distance: int = MAX_DISTANCE, crowded: int = 1000) -> DataFrame:
    """Links (``a``, ``b``) that join all distinct ``fingerprint`` values up to ``max_distance`` (0 to 3) bits apart.

    Variants shared by up to ``crowded`` fingerprints give each pair; beyond that they give
    links to the smallest member of each meeting point, which connect the same fingerprints.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError("max_distance has to be 0 to 3 bits")
    halves = prints.select(
        "fingerprint",
        F.explode(
            F.array(
                F.struct(
                    F.lit(0).alias("side"),
                    F.expr(f"shiftrightunsigned(fingerprint, 32) & {HALF}L").alias("half"),
                    F.expr(f"fingerprint & {HALF}L").alias("other"),
                ),
                F.struct(
                    F.lit(1).alias("side"),
                    F.expr(f"fingerprint & {HALF}L").alias("half"),
                    F.expr(f"shiftrightunsigned(fingerprint, 32) & {HALF}L").alias("other"),
                ),
            )
        ).alias("h"),
    ).select("fingerprint", "h.*")
    # Of two halves one bit apart, the one without the bit reaches the other by setting it.
    unset = F.filter(F.array(*(F.lit(1 << i) for i in range(32))), lambda bit: F.col("half").bitwiseAND(bit) == 0)
    variants = halves.select(
        "fingerprint", "side", "other", F.explode(F.concat(F.array(F.lit(0).cast("long")), unset)).alias("bit"), "half"
    ).select("fingerprint", "side", "other", (F.col("half") + F.col("bit")).alias("half"), (F.col("bit") != 0).cast("int").alias("off"))
    distance = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    crowds = halves.groupBy("side", "half").count().where(F.col("count") > crowded).select("side", "half")
    crowds = checkpointed(crowds)
    if crowds.isEmpty():
        return _pairs(halves, variants).where(distance <= max_distance)
    calm = [x.join(crowds, ["side", "half"], "left_anti") for x in (halves, variants)]
    pairs = _pairs(*calm).where(distance <= max_distance)
    near, far = max_distance // 2, max_distance - max_distance // 2
    flips = [(sum(1 << i for i in c), n) for n in range(far + 1) for c in combinations(range(32), n)]
    ball = F.array(*(F.struct(F.lit(mask).alias("mask"), F.lit(n).alias("n")) for mask, n in flips))
    met = (
        variants.join(crowds, ["side", "half"], "left_semi")
        .select("fingerprint", "side", "half", "other", "off", F.explode(ball).alias("flip"))
        .select("fingerprint", "side", "half", F.expr("other ^ flip.mask").alias("point"), F.expr("off + flip.n").alias("away"))
        .where(F.col("away") <= far)
    )
    hubs = (
        met.groupBy("side", "half", "point")
        .agg(F.min(F.struct("away", "fingerprint")).alias("hub"), F.count("*").alias("n"))
        .where((F.col("hub.away") <= near) & (F.col("n") > 1))
    )
    stars = met.join(hubs, ["side", "half", "point"]).select(
        F.col("hub.fingerprint").alias("a"), F.col("fingerprint").alias("b")
    )
    return pairs.unionByName(stars.where("a <> b").distinct())


def _pairs(halves: DataFrame, variants: DataFrame) -> DataFrame:
    bases = halves.select("side", "half", F.col("fingerprint").alias("b"))
    return (
        variants.join(bases, ["side", "half"])
        .where((F.col("off") == 1) | (F.col("fingerprint") < F.col("b")))
        .select(F.col("fingerprint").alias("a"), "b")
    )


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` (smallest doc_id reachable by links) of every document.

    Null, empty and blank texts have fingerprint zero and link like any other.  Rows with
    equal ids give a row each; null ids never name a component unless it has no other.
    """
    prints = checkpointed(fingerprints(docs, ["doc_id"], shingle_words))
    distinct = checkpointed(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")))
    members = connected_components(near_links(distinct, max_distance)).withColumnRenamed("node", "fingerprint")
    named = distinct.join(members, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint")
    )
    linked = named.where(F.col("component").isNotNull())
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return prints.join(linked.join(smallest, "component").select("fingerprint", "component_id"), "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )

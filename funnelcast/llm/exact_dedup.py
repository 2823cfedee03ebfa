"""Exact deduplication of long texts through content-defined chunk recipes.

A text without its whitespace is cut wherever its bytes show a short pattern, so equal
passages give equal chunks wherever they stand, in any script.  Each distinct chunk gets an
identifier: its 64-bit hash, checked against the content of all chunks with that hash and
replaced by a SHA-256 where two differ.  A text is then its ordered list of identifiers, its
recipe, and texts are equal exactly when their recipes are.  Chunk contents move once, for
that check; everything after it moves recipes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from funnelcast.session import checkpointed

WHITESPACE = r"[\x20\x09-\x0D]+"
_SEVEN, _THREE = ("".join(rf"\x{high:x}{low}" for high in range(16)) for low in "73")
#: A chunk ends after two bytes whose lower halves are 7 and 3, with one byte between them, or two in
#: scripts of three bytes a character; in prose that is every few hundred characters.
CHUNK_END = rf"(?s)(?<=[{_SEVEN}].[{_THREE}])|(?<=[\x87\x97\xa7\xb7]..[\x83\x93\xa3\xb3])"
#: Hashes of chunks with several contents up to which only these chunks get a SHA-256; beyond, all do.
MOST_COLLISIONS = 100_000


def chunks_of(text: Column) -> Column:
    """The chunks of a text, each a string with one character per UTF-8 byte."""
    return F.split(F.decode(text.cast("binary"), "ISO-8859-1"), CHUNK_END)


def recipe(chunks: Column, chunk_hash: Callable[[Column], Column], collided: list[int] | None) -> Column:
    """Identifiers of the chunks in order: hashes, but SHA-256 for the ``collided`` ones (None: for all)."""

    def identify(chunk: Column) -> Column:
        plain, sure = F.hex(chunk_hash(chunk)), F.sha2(chunk, 256)
        if collided is None:
            return sure
        return F.when(chunk_hash(chunk).isin(collided), sure).otherwise(plain) if collided else plain

    return F.array_join(F.transform(chunks, identify), ",")


def equal_text_groups(
    docs: DataFrame, chunk_hash: Callable[[Column], Column] = F.xxhash64, most_collisions: int = MOST_COLLISIONS
) -> DataFrame:
    """For every document (``doc_id``, ``text``) the one that stays of all with equal text.

    Texts are equal when they are identical without ASCII whitespace; null counts as empty.
    The row with the most characters stays, then the smallest ``doc_id`` (null ids last).
    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (of the text
    without whitespace).  Rows that repeat an id and its text share the answer.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    plain = docs.select("doc_id", F.length(text).alias("n"), F.regexp_replace(text, WHITESPACE, "").alias("plain"))
    chunks = chunks_of(F.col("plain"))
    contents = (
        plain.select(F.explode(chunks).alias("chunk"))
        .select(chunk_hash(F.col("chunk")).alias("hash"), "chunk")
        .distinct()
    )
    collisions = contents.groupBy("hash").count().where("count > 1").select("hash").limit(most_collisions + 1).collect()
    collided = [row.hash for row in collisions] if len(collisions) <= most_collisions else None
    recipes = checkpointed(
        plain.select(
            "doc_id", "n", F.sha2("plain", 256).alias("text_sha256"), recipe(chunks, chunk_hash, collided).alias("recipe")
        )
    )
    groups = recipes.groupBy("recipe").agg(
        F.count("*").alias("group_size"),
        F.min(F.struct((-F.col("n")).alias("n"), F.isnull("doc_id").alias("unnamed"), "doc_id")).alias("first"),
    )
    return recipes.join(groups.select("recipe", "group_size", F.col("first.doc_id").alias("keep_id")), "recipe").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )

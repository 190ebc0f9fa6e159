"""I-Match fingerprints: hashes of a document's telling terms, for several random lexicons.

Very common terms say little about a document and very rare ones are often
typing errors, so only terms within a band of document frequency count. The
band's terms are all dealt at random into ``SUBSETS`` lexicons, 24 of them large,
for short texts, and the others small, for long ones; a document's fingerprint has one hash for each, of the set of its terms there, and one of
all its terms. A set's hash is the XOR of its terms' hashes, which, like a hash
of the sorted terms, depends on nothing but the set. Small changes to a text
leave most hashes as they are.

A term that stands in ``RARE`` of all documents or more is one of at most
(mean number of distinct terms) / ``RARE`` terms, whatever the number of
documents. That bounds the lexicon that every task gets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from tidemark.llm.common import read_table
from tidemark.llm.near_copies import stored

RARE, COMMON = 0.002, 0.05
SUBSETS = 88
NO_ID = -(1 << 63)
_BREAKS = r"[\s\p{Punct}]+"


def _terms(text: str) -> Column:
    """Each distinct term of a text, one row each."""
    return F.explode_outer(F.array_distinct(F.split(F.lower(F.col(text)), _BREAKS)))


def lexicon(texts: DataFrame, rare: float = RARE, common: float = COMMON) -> DataFrame:
    """(term, subset) of the terms that stand in a share of ``rare`` to ``common`` of all texts, and in two at least."""
    n = texts.count()
    counts = texts.select(_terms("text").alias("word")).where("word != ''").groupBy(F.xxhash64("word").alias("term")).count()
    slot = F.pmod(F.xxhash64("term"), F.lit(1024))  # 24 lexicons of 32 slots and 64 of 4
    subset = F.when(slot < 768, F.floor(slot / 32)).otherwise(24 + F.floor((slot - 768) / 4))
    return (counts.where((F.col("count") >= max(2, rare * n)) & (F.col("count") <= common * n))
            .select("term", subset.cast("int").alias("subset")))


def fingerprints(texts: DataFrame, keys: list[str], words: DataFrame) -> DataFrame:
    """``keys`` and ``hashes``: one number per subset (null without a term there), then one of all terms."""
    terms = texts.select(*keys, _terms("text").alias("word")).select(*keys, F.when(F.col("word") != "", F.xxhash64("word")).alias("term"))
    known = terms.join(F.broadcast(words), "term", "left")
    half = SUBSETS // 2  # each sum holds the hashes of two subsets, k in its lower bits and half + k in its upper ones
    known = known.select(*keys, "term", F.pmod("subset", F.lit(half)).alias("at"), (F.col("subset") >= half).alias("upper"))
    known = known.withColumn("part", F.when(F.col("upper"), F.col("term").bitwiseAND(F.lit(-1 << 32))).otherwise(F.shiftrightunsigned("term", 32)))
    bit = F.expr("shiftleft(1L, at)")
    parts = [F.bit_xor(F.when(F.col("at") == k, F.col("part"))).alias(f"h{k}") for k in range(half)]
    hashed = known.groupBy(*keys).agg(*parts, F.bit_or(F.when(~F.col("upper"), bit)).alias("lower_used"), F.bit_or(F.when(F.col("upper"), bit)).alias("upper_used"),
                                      F.bit_xor(F.shiftright("term", 32).cast("int")).alias("all"))
    lower = [F.when(F.col("lower_used").bitwiseAND(F.lit(1 << k)) != 0, F.shiftright(F.shiftleft(f"h{k}", 32), 32).cast("int")) for k in range(half)]
    upper = [F.when(F.col("upper_used").bitwiseAND(F.lit(1 << k)) != 0, F.shiftright(f"h{k}", 32).cast("int")) for k in range(half)]
    return hashed.select(*keys, F.array(*lower, *upper, "all").alias("hashes"))


def likeness(a: str, b: str) -> Column:
    """Share of equal hashes among those that either text has; 1 if neither has any term."""
    both = F.zip_with(a, b, lambda x, y: F.when(x.isNull() & y.isNull(), None).otherwise(x.eqNullSafe(y)))
    judged = F.filter(both, lambda e: e.isNotNull())
    return F.when(F.size(judged) == 0, 1.0).otherwise(F.size(F.filter(judged, lambda e: e)) / F.size(judged))


def written(hashes: str) -> Column:
    """A fingerprint as text: hexadecimal numbers, a dot where a subset has no term."""
    return F.array_join(F.transform(hashes, lambda h: F.coalesce(F.hex(h.cast("long").bitwiseAND(F.lit(0xFFFFFFFF))), F.lit("."))), "-")


def followers(keys: DataFrame) -> DataFrame:
    """(id, tag) with the document that follows in descending order; the first follows the last.

    Documents are ordered in ranges, each on its own, and ranges are joined by
    their first documents, one row per range.
    """
    ranged = stored(keys.distinct().repartitionByRange("id", "tag").withColumn("part", F.spark_partition_id()), "order")
    key = F.struct("id", "tag")
    first = ranged.groupBy("part").agg(F.max(key).alias("first"))
    top = F.max("first").over(W.partitionBy())
    first = first.select("part", F.coalesce(F.lag("first").over(W.orderBy("part")), top).alias("after"))
    along = W.partitionBy("part").orderBy(F.desc("id"), F.desc("tag"))
    return (ranged.withColumn("next", F.lead(key).over(along)).join(F.broadcast(first), "part")
            .withColumn("next", F.coalesce("next", "after"))
            .select("id", "tag", "n_chars", F.col("next.id").alias("next_id"), F.col("next.tag").alias("next_tag")))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every document, and the text that an edit of its second half would give.

    The edited text has its last floor(n / 2) characters replaced by the first as
    many, or all, of the next document in descending id order; documents with
    one id are ordered by a hash of their texts. Returns doc_id, n_chars,
    edited_sha256, fingerprint, edited_fingerprint, and the likeness of the
    document's fingerprint to the edited text's (near_edited) and the next
    document's (near_next). Null texts count as empty. Rows equal in id and text
    count as one document in the order, and each gets the result. Rows without
    an id come last, as the lowest 64-bit number would, which stands for them.

    Texts are dealt by id once; of the next document, only the part that is
    needed travels.
    """
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    words = stored(lexicon(texts), "lexicon")
    texts = texts.select("id", F.xxhash64("text").alias("tag"), "text")
    order = stored(followers(texts.select("id", "tag", F.length("text").cast("long").alias("n_chars"))), "followers")
    wanted = order.select(F.col("id").alias("for_id"), F.col("tag").alias("for_tag"), F.col("next_id").alias("id"),
                          F.col("next_tag").alias("tag"), "n_chars")
    heads = (wanted.join(texts, ["id", "tag"])
             .select(F.col("for_id").alias("id"), F.col("for_tag").alias("tag"), F.col("id").alias("next_id"), F.col("tag").alias("next_tag"),
                     F.expr("substring(text, 1, cast(n_chars div 2 as int))").alias("head")).dropDuplicates(["id", "tag"]))
    edited = texts.join(heads, ["id", "tag"]).withColumn("n_chars", F.length("text").cast("long")).select(
        "id", "tag", F.monotonically_increasing_id().alias("row"), "n_chars", "next_id", "next_tag", "text",
        F.concat(F.expr("substring(text, 1, cast(n_chars - n_chars div 2 as int))"), "head").alias("edited"))
    keys = ["id", "tag", "row", "n_chars", "next_id", "next_tag", "sha"]
    versions = edited.withColumn("sha", F.sha2("edited", 256)).select(
        *keys, F.inline(F.array(F.struct(F.lit(False).alias("is_edited"), F.col("text").alias("text")),
                                F.struct(F.lit(True).alias("is_edited"), F.col("edited").alias("text")))))
    hashed = stored(fingerprints(versions, [*keys, "is_edited"], words).groupBy(*keys).agg(
        F.max(F.when(~F.col("is_edited"), F.col("hashes"))).alias("own"), F.max(F.when(F.col("is_edited"), F.col("hashes"))).alias("changed")), "fingerprints")
    after = hashed.select(F.col("id").alias("next_id"), F.col("tag").alias("next_tag"), F.col("own").alias("following")).dropDuplicates(["next_id", "next_tag"])
    return hashed.join(after, ["next_id", "next_tag"]).select(
        F.when(F.col("id") != NO_ID, F.col("id")).alias("doc_id"), "n_chars", F.col("sha").alias("edited_sha256"),
        written("own").alias("fingerprint"), written("changed").alias("edited_fingerprint"),
        likeness("own", "changed").alias("near_edited"), likeness("own", "following").alias("near_next"))


def fingerprinted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all ``documents``, before and after an edit."""
    return compare_with_edits(read_table(spark, folder, "documents"))

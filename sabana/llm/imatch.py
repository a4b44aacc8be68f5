"""Document fingerprints from the middle of the vocabulary (I-Match).

Very common terms say little about a document and very rare ones break at the
first typing error, so a fingerprint keeps only terms whose document frequency
(and so whose inverse document frequency) lies in a band.  The distinct terms
that remain are sorted and hashed once for each of several randomised
sub-lexicons: a hash changes only when a term of its own sub-lexicon does.
Sub-lexicons come in several densities, since a sparse one suits a long
document and a dense one a short document.

Everything is built from Spark's own column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sabana.llm.common import cut_lineage, read, whole_text
from sabana.operators.warehouse import dense_ids

#: The band: the least and the greatest share of documents that hold a term.
#: The least share bounds the lexicon: documents of 300 distinct terms on
#: average can have at most 300 / 0.001 such terms, however many they are.
LEAST_SHARE = 0.001
GREATEST_SHARE = 0.2

#: The lexicon is kept as a bitmap of this many bits (as a power of two).
SLOT_BITS = 20

#: (density, number): so many sub-lexicons that hold one term in 2**density.
SUB_LEXICONS = ((3, 8), (5, 12), (7, 12), (9, 16))

#: Hexadecimal digits of each hash in a fingerprint.
HASH_DIGITS = 4

#: What Spark's hash of an empty array ends in.
NO_TERMS = "2A"


def terms(text: Column) -> Column:
    """Sorted hashes of the distinct lower-case words of a whole text."""
    words = F.filter(F.split(F.lower(text), r"[\s\p{Punct}]+"), lambda w: w != "")
    return F.array_sort(F.array_distinct(F.transform(words, lambda w: F.xxhash64(w))))


def lexicon(docs: DataFrame) -> DataFrame:
    """One row with the bitmap of all terms in the band, as an array of 64-bit words.

    Document frequencies are exact and cover all documents.  The bitmap has a
    fixed size of 128 KB; a term outside the band that shares a bit with one
    inside it counts as inside, in every document alike.
    """
    total = docs.agg(F.count(F.lit(1)).alias("total"))
    share = F.col("count") / F.col("total")
    band = (
        docs.select(F.explode(terms(whole_text("text"))).alias("term"))
        .groupBy("term")
        .count()
        .crossJoin(F.broadcast(total))
        .where((share >= LEAST_SHARE) & (share <= GREATEST_SHARE))
    )
    bit = F.col("term").bitwiseAND(F.lit((1 << SLOT_BITS) - 1))
    words = (
        band.select(bit.alias("bit"))
        .groupBy(F.shiftright("bit", 6).alias("at"))
        .agg(F.expr("bit_or(shiftleft(1L, cast(bit & 63 AS int)))").alias("bits"))
    )
    every = docs.sparkSession.range(1 << (SLOT_BITS - 6)).withColumnRenamed("id", "at")
    filled = every.join(words, "at", "left").select(F.struct("at", F.coalesce("bits", F.lit(0).cast("long")).alias("bits")).alias("word"))
    return filled.agg(F.transform(F.array_sort(F.collect_list("word")), lambda w: w["bits"]).alias("lexicon"))


def in_band(found: Column, bitmap: Column) -> Column:
    """Those of the terms that the lexicon holds."""

    def held(term: Column) -> Column:
        bit = term.bitwiseAND(F.lit((1 << SLOT_BITS) - 1))
        word = F.element_at(bitmap, (F.shiftright(bit, 6) + 1).cast("int"))
        return F.getbit(word, bit.bitwiseAND(F.lit(63)).cast("int")) == 1

    return F.filter(found, held)


def place(term: Column, density: int) -> Column:
    """Which of 2**density sub-lexicons a term belongs to: bits of its hash, others for each density."""
    return F.shiftright(term, 64 - sum(d for d, _ in SUB_LEXICONS if d <= density)).bitwiseAND(F.lit((1 << density) - 1))


def with_fingerprint(df: DataFrame, text: str, bitmap: DataFrame, name: str) -> DataFrame:
    """``df`` with the fingerprint of its text column ``text`` as column ``name``.

    A fingerprint lists a hash for each sub-lexicon, ``NO_TERMS`` where the text
    has no term of it.  A text without any term in the band is represented by
    all its terms.  Null and empty texts have a fingerprint of ``NO_TERMS``.
    """
    df = df.withColumn("__terms", terms(whole_text(text))).crossJoin(F.broadcast(bitmap))
    df = df.withColumn("__band", in_band(F.col("__terms"), F.col("lexicon"))).drop("lexicon")
    df = df.withColumn("__band", F.when(F.size("__band") > 0, F.col("__band")).otherwise(F.col("__terms")))
    # First the terms of all sub-lexicons of one density, then those of each.
    df = df.withColumns({f"__d{d}": F.filter("__band", lambda t: place(t, d) < n) for d, n in SUB_LEXICONS})
    own = [F.filter(f"__d{d}", lambda t: place(t, d) == k) for d, n in SUB_LEXICONS for k in range(n)]
    df = df.withColumn(name, F.array_join(F.transform(F.array(*own), lambda kept: F.right(F.hex(F.xxhash64(kept)), F.lit(HASH_DIGITS))), "-"))
    return df.drop("__terms", "__band", *[f"__d{d}" for d, _ in SUB_LEXICONS])


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1: of the sub-lexicons with terms
    of either text, the share with equal hashes.  Equal fingerprints give 1."""
    pairs = F.arrays_zip(F.split(a, "-").alias("a"), F.split(b, "-").alias("b"))
    used = F.filter(pairs, lambda p: (p["a"] != NO_TERMS) | (p["b"] != NO_TERMS))
    same = F.size(F.filter(pairs, lambda p: (p["a"] == p["b"]) & (p["a"] != NO_TERMS)))
    return F.when(a == b, 1.0).otherwise(same / F.greatest(F.size(used), F.lit(1)))


def next_documents(docs: DataFrame) -> DataFrame:
    """asker, giver, need: the document after each one by descending doc_id, and how
    many of its first characters are asked for (a third of the asker's length).

    After the last document comes the first.  Rows that share a doc_id count as
    one document, and a missing doc_id as the smallest.
    """
    needs = docs.groupBy("doc_id").agg(F.max(F.floor(F.char_length(whole_text("text")) / 3)).alias("need"))
    ranked = dense_ids(needs, ["doc_id"], "rank")
    highest = ranked.agg(F.max("rank").alias("highest"))
    asking = ranked.crossJoin(F.broadcast(highest)).select(
        F.col("doc_id").alias("asker"), "need", F.when(F.col("rank") > 1, F.col("rank") - 1).otherwise(F.col("highest")).alias("rank")
    )
    return asking.join(ranked.select("rank", F.col("doc_id").alias("giver")), "rank").select("asker", "giver", "need")


def edit_study(docs: DataFrame) -> DataFrame:
    """Fingerprints of all documents, before and after an edit, and how alike they are.

    The edit replaces the last third of a text by the start of the next
    document.  ``near_edited`` should be high and ``near_next``, against an
    unrelated document, near 0: a check that the band and the sub-lexicons suit
    a corpus.  Of rows that share a doc_id, the smallest text is the one that
    the neighbouring document sees.
    """
    docs = docs.select("doc_id", whole_text("text").alias("text"))
    bitmap = cut_lineage(lexicon(docs))
    marked = with_fingerprint(docs, "text", bitmap, "fingerprint")
    given = (
        marked.join(next_documents(docs), F.col("doc_id").eqNullSafe(F.col("giver")))
        .select("asker", F.expr("left(text, cast(need AS int))").alias("head"), F.col("fingerprint").alias("next_fingerprint"))
        .groupBy("asker")
        .agg(F.min(F.struct("head", "next_fingerprint")).alias("next"))
    )
    length = F.char_length("text")
    third = F.floor(length / 3).cast("int")
    both = marked.join(given, F.col("doc_id").eqNullSafe(F.col("asker"))).select(
        "doc_id",
        length.cast("long").alias("n_chars"),
        F.concat(F.left("text", length - third), F.left("next.head", third)).alias("edited"),
        "fingerprint",
        F.col("next.next_fingerprint").alias("next_fingerprint"),
    )
    return with_fingerprint(both, "edited", bitmap, "edited_fingerprint").select(
        "doc_id",
        "n_chars",
        F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, to find copies by equality and edited copies by likeness."""
    return edit_study(read(spark, folder, "documents"))

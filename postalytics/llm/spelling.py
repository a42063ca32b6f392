"""Spelling variants: rare words that one typing error turns into a much more frequent one."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from postalytics.runtime import materialize, materialize_measured, temporary_tables

LETTERS = r"A-Za-zÀ-ÿ"
# Latin letters from the most to the least frequent; dealt in turn, every part gets some of the frequent ones.
BY_FREQUENCY = "etaoinsrhldcumfpgwybvkxjqz"
PARTS = 4
# One typing error changes a word's letter multiset by at most this much: one letter less, one letter more.
DISTANCE = 2


def letter_runs(docs: DataFrame, min_letters: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every unbroken run of at least ``min_letters`` letters: ``doc`` and ``word``, A-Z in lower case.

    A run occurs as often as in the texts; NULL and empty texts have none.
    """
    runs = F.regexp_extract_all(F.col(text_col), F.lit(f"[{LETTERS}]{{{min_letters},}}+"), 0)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return docs.select(F.col(id_col).alias("doc"), F.explode(runs).alias("word")).withColumn(
        "word", F.translate("word", upper, upper.lower())
    )


def _signatures(word: Column) -> Column:
    """One hash for every choice of parts of the word's letters.

    The letters fall into ``PARTS`` parts.  Multisets that differ in at most
    ``DISTANCE`` letters are equal in all but so many parts, so words that are
    near share at least one of these.
    """
    letters = F.sort_array(F.split(word, ""))
    place = lambda x: F.coalesce(F.nullif(F.instr(F.lit(BY_FREQUENCY), x), F.lit(0)), F.ascii(x)) % PARTS
    within = lambda part: F.filter(letters, lambda x: place(x) == part)
    parts = [F.array_join(within(part), "") for part in range(PARTS)]
    return F.array(*[F.xxhash64(F.lit(i), *kept) for i, kept in enumerate(combinations(parts, PARTS - DISTANCE))])


def _halves(word: Column, shorter: Column) -> list[Column]:
    """Hashes of the first and the last half; one typing error leaves either as it is.

    ``shorter`` is the length of the shorter word of the pair.
    """
    half = F.floor(shorter / 2).cast("int")
    rest = shorter - half
    return [
        F.xxhash64(shorter, F.substring(word, F.lit(1), half)),
        F.xxhash64(-shorter, F.substring(word, F.length(word) - rest + 1, rest)),
    ]


def near_words(words: DataFrame) -> DataFrame:
    """Pairs ``short``, ``long`` of distinct words one inserted, deleted or replaced letter apart.

    ``words`` has unique ``word`` and its count ``n``, which comes along as
    ``short_n`` and ``long_n``.  A pair of equally long words is in
    alphabetical order.  Each signature is looked up together with the half
    of the word that the error left alone, so that words made of the same
    letters do not all meet.
    """
    word, length = F.col("word"), F.length("word")
    same, less = _halves(word, length), _halves(word, length - 1)
    # Stored, so that the letters are not sorted anew for every key.
    words = materialize(words.select(
        "word", "n", _signatures(word).alias("signatures"), F.array(*same).alias("same"), F.array(*same, *less).alias("either")
    ))

    def keys(side: str, halves: str) -> DataFrame:
        rows = words.select(word.alias(side), F.col("n").alias(f"{side}_n"), "signatures", F.explode(halves).alias("half"))
        rows = rows.select(side, f"{side}_n", "half", F.explode("signatures").alias("signature"))
        return rows.select(side, f"{side}_n", F.col("half").bitwiseXOR(F.col("signature")).alias("key"))

    ordered = (F.length("short") < F.length("long")) | (F.col("short") < F.col("long"))
    # Sorted, not broadcast: each word stands for dozens of keys, which Spark's size estimate leaves out.
    found = keys("short", "same").hint("merge").join(keys("long", "either"), "key")
    return found.where(ordered & (F.levenshtein("short", "long", 1) == 1)).drop("key").distinct()


def _last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, where following ``form`` from word to word ends; each round doubles the steps taken."""
    roots = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next")
        stepped, seen = materialize_measured(stepped, moved=F.count("next"))
        roots = stepped.select("word", "root")
        if not seen["moved"]:
            return roots


def spelling_variants(
    words: DataFrame, word_col: str = "word", min_letters: int = 7, min_count: int = 2, ratio: int = 10
) -> DataFrame:
    """For every word the frequent word that it is probably a misspelling of.

    ``words`` has one row per occurrence.  Words of at least ``min_letters``
    characters that occur at least ``min_count`` times are compared; two are
    near if one inserted, deleted or replaced character separates them.  A
    word's ``form`` is its most frequent near word (ties: the first in
    code-point order), if that is at least ``ratio`` times as frequent.

    Returns ``word``, its count ``n``, ``form`` and its count ``form_n`` (both
    NULL if there is none), ``n_near`` (how many words are near) and ``root``,
    the word at which following the forms ends: ``word`` itself without a
    form.  NULL words are ignored.  Memory does not depend on how often a
    word occurs, as occurrences are counted before anything is compared.
    """
    with temporary_tables(words.sparkSession) as tables:
        counted = words.select(F.col(word_col).alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
        # One condition on both, as Spark would test the length of every occurrence if it stood alone.
        counted = materialize(counted.where(F.when(F.col("n") >= min_count, F.length("word")) >= min_letters))
        pairs = materialize(near_words(counted))
        sides = [pairs.select(F.col(a).alias("word"), F.col(b).alias("near"), F.col(f"{b}_n").alias("near_n")) for a, b in (("short", "long"), ("long", "short"))]
        best = sides[0].unionByName(sides[1]).groupBy("word").agg(
            F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
        )
        judged = counted.join(best, "word", "left").withColumn("near_n", -F.col("best.less"))
        takes = F.col("near_n") >= ratio * F.col("n")
        judged = materialize(judged.select(
            "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(takes, F.col("best.near")).alias("form"), F.when(takes, F.col("near_n")).alias("form_n"),
        ))
        result = judged.join(_last_forms(judged.where("form is not null")), "word", "left")
        return tables.keep(result.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"))

"""Lemmas for words that the dictionary lacks, guessed from how known words inflect.

Every dictionary entry shows how one word ending is rewritten into that of a lemma. A new
word takes the rewritings of the longest ending that known words share with it, each with
its share among them. That leaves several candidates; the forms of one word vote together:
a lemma that many of the words could come from beats one that only a single word suggests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsgrain.sources.tables import bounded_broadcast

# Letters of a word's end that rules look at.
LONGEST_ENDING = 4


def ending_rules(lexicon: DataFrame, longest: int = LONGEST_ENDING) -> DataFrame:
    """(ending, rules): for each word ending the rewritings seen with it, as (cut, add, share).

    A rewriting takes `cut` letters off the word's end and appends `add`. One row per
    ending; its share sums to 1.
    """
    shared = F.size(F.filter(
        F.sequence(F.lit(1), F.greatest(F.least(F.length("word"), F.length("lemma")), F.lit(1))),
        lambda i: F.left("word", i) == F.left("lemma", i),
    ))
    entries = lexicon.where("word != '' AND lemma != ''").select(
        "word", "lemma", shared.alias("shared"), (F.length("word") - shared).alias("cut")
    )
    reach = F.least(F.length("word"), F.lit(longest))
    seen = entries.where(F.col("cut") <= reach).select(
        "cut", F.expr("substring(lemma, shared + 1)").alias("add"),
        F.explode(F.transform(F.sequence("cut", reach), lambda k: F.right("word", k))).alias("ending"),
    )
    counts = seen.groupBy("ending", "cut", "add").agg(F.count(F.lit(1)).alias("n"))
    listed = counts.groupBy("ending").agg(F.sum("n").alias("total"), F.collect_list(F.struct("cut", "add", "n")).alias("seen"))
    rules = F.transform("seen", lambda r: F.struct(r["cut"].alias("cut"), r["add"].alias("add"), (r["n"] / F.col("total")).alias("share")))
    return listed.select("ending", rules.alias("rules"))


def guess_lemmas(words: DataFrame, lexicon: DataFrame, longest: int = LONGEST_ENDING) -> DataFrame:
    """(word, lemma): a lemma for each different word of `words`, never null or empty.

    Only `lexicon` (word, lemma) is learned from. A word without any known ending is its
    own lemma. Equal candidates go by lemma. Null and empty words are left out.
    """
    rules = bounded_broadcast(ending_rules(lexicon, longest), bound_by=lexicon)
    asked = words.where("word != ''").select("word").distinct()
    ends = F.transform(
        F.sequence(F.lit(0), F.least(F.length("word"), F.lit(longest))), lambda k: F.struct(k.alias("k"), F.right("word", k).alias("ending"))
    )
    matched = (
        asked.select("word", F.explode(ends).alias("end")).select("word", "end.*").join(rules, "ending")
        .groupBy("word").agg(F.max_by("rules", "k").alias("rules"))
    )
    rewritten = F.concat(F.expr("left(word, length(word) - rule.cut)"), F.col("rule.add"))
    candidates = (
        matched.select("word", F.explode("rules").alias("rule"))
        .select("word", rewritten.alias("lemma"), F.col("rule.share").alias("share")).where("lemma != ''")
    )
    votes = candidates.groupBy("lemma").agg(F.sum("share").alias("votes"))
    ranked = F.struct((F.col("share") * F.col("votes") * F.col("votes")).alias("score"), "lemma")
    best = candidates.join(votes, "lemma").groupBy("word").agg(F.max(ranked)["lemma"].alias("lemma"))
    return asked.join(best, "word", "left").select("word", F.coalesce("lemma", "word").alias("lemma"))


def share_right(guesses: DataFrame, lexicon: DataFrame) -> DataFrame:
    """One row (words, correct): guessed words that `lexicon` lists, and the share guessed as listed."""
    listed = guesses.join(lexicon.select("word", F.col("lemma").alias("listed")), "word")
    return listed.agg(
        F.count(F.lit(1)).alias("words"), F.avg((F.col("lemma") == F.col("listed")).cast("double")).alias("correct")
    )

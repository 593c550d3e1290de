"""Guessed lemmas: made-up paradigms, and held-out words of the dictionary."""

from newsgrain.operators.lemma_rules import guess_lemmas, share_right
from newsgrain.plans import queries

WORD = "word string, lemma string"


def test_forms_of_a_new_word_agree(spark):
    known = [(stem + end, stem + "а") for stem in ("рыб", "гор", "трав") for end in ("а", "ы", "у", "ами")]
    known += [(stem + end, stem) for stem in ("стол", "куст") for end in ("", "ы", "у", "ами", "ом")]
    new = [(stem + end,) for stem, ends in (("ламп", ("а", "ы", "у", "ами")), ("сад", ("", "ы", "у", "ом"))) for end in ends]
    words = spark.createDataFrame([*new, new[0], (None,), ("",)], "word string")
    got = dict(map(tuple, guess_lemmas(words, spark.createDataFrame(known, WORD)).collect()))
    assert got == {w: "лампа" if w.startswith("ламп") else "сад" for (w,) in new}


def test_without_a_dictionary_words_stand_for_themselves(spark):
    words = spark.createDataFrame([("дом",), ("дома",)], "word string")
    got = guess_lemmas(words, spark.createDataFrame([], WORD)).collect()
    assert sorted(map(tuple, got)) == [("дом", "дом"), ("дома", "дома")]


def test_held_out_words_are_mostly_right(spark, data_root):
    folder = f"{data_root}/sf0.01"
    guesses = queries.guess_lemmas(spark, folder)
    judged = share_right(guesses.where("part = 'test'"), queries.lexicon(spark, folder)).first()
    assert judged["words"] > 5000 and judged["correct"] > 0.85
    unknown = {r["word"] for r in queries.unknown_words(spark, folder).collect()}
    assert {r["word"] for r in guesses.where("part = 'unknown'").collect()} == unknown
    assert guesses.where("lemma IS NULL OR lemma = ''").count() == 0

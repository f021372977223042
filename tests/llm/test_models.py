"""Language, toxicity, licence and text-score models on made-up texts."""

import numpy as np

from logweave.llm import language, matching_model, text_scores, toxicity
from pyspark.sql import functions as F

ENGLISH = "the weather in the north is cold and the wind comes from the sea with rain".split()
GERMAN = "das wetter im norden ist kalt und der wind kommt mit regen von der see".split()


def _sentence(words, seed, n=12):
    return " ".join(np.random.default_rng(seed).choice(words, n))


def test_held_out_languages_are_found_and_odd_texts_rejected(spark):
    rows = [(i, _sentence(ENGLISH if i % 2 else GERMAN, i), "en" if i % 2 else "de") for i in range(200)]
    docs = spark.createDataFrame([*rows, (None, "x", "en"), (999, None, None)], "doc_id long, text string, lang string")
    learned = language.learn_dictionaries(docs.where("doc_id < 150"))
    tests = [r for r in rows if r[0] >= 150] + [(500, None, "und"), (501, "12 + 3!", "und"), (502, "", "und")]
    found = (spark.createDataFrame(tests, "doc_id long, text string, lang string")
             .withColumn("found", language.identify(F.col("text"), learned)).collect())
    assert all(r.found.lang == r.lang and 0 <= r.found.score <= 1 for r in found)
    assert {r.doc_id for r in found if r.found.rejected} == {500, 501, 502}
    assert language.learn_dictionaries(docs.limit(0)) == {}
    assert language.classifier({})("any text")[0] == "und"


def test_mixed_and_unlearned_texts_have_narrow_margins(spark):
    rows = [(i, _sentence(ENGLISH if i % 2 else GERMAN, i, 40), "en" if i % 2 else "de") for i in range(100)]
    classify = language.classifier(language.learn_dictionaries(
        spark.createDataFrame(rows, "doc_id long, text string, lang string")))
    german, english = _sentence(GERMAN, 500, 3000), _sentence(ENGLISH, 501, 150)
    alone, mixed = classify(german), classify(f"{german} {english}")
    # A short passage in another language takes no more than its share of the lead.
    assert alone[0] == mixed[0] == "de" and mixed[2] > 0.85 * alone[2] and not mixed[3]
    # Made-up words of no language.
    strange = " ".join("".join(np.random.default_rng(i).choice(list("kxqzvj"), 6)) for i in range(400))
    assert classify(strange)[3]


def test_a_fifth_language_has_a_model_of_its_own(spark):
    # Made-up languages; the fifth has the fewest documents.
    words = [[f"{c}{v}{c}" for v in "aeiou"] for c in "bdfgk"]
    rows = [(100 * k + i, _sentence(words[k], i, 20), f"l{k}") for k in range(5) for i in range(20 - k)]
    rows += [(1000 + k, _sentence(words[k], 99, 20), None) for k in range(5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {r.doc_id: r.score for r in text_scores.score_texts(docs, F.col("doc_id") < 1000).collect()}
    assert abs(found[1004] - found[1000]) < 0.15 * abs(found[1000])


def test_swaps_of_identity_terms_hardly_change_scores(spark):
    # Made-up labels in which one group's name comes with insults far more often.
    rows = [(i, f"{_sentence(ENGLISH, i)} {'gay idiot' if i % 2 else 'straight'}", i % 2) for i in range(300)]
    docs, labels = (spark.createDataFrame(rows, "doc_id long, text string, toxic int").select("doc_id", c)
                    for c in ("text", "toxic"))
    gaps = []
    for fairness in (0.0, 10.0):
        model = toxicity.learn_toxicity(docs, labels, fairness=fairness)
        gaps.append(abs(model.score("the gay people") - model.score("the straight people")))
        assert model.score("what an idiot") > model.score("what a day")
    assert gaps[1] < 0.1 < gaps[0]
    assert toxicity.learn_toxicity(docs, labels.where("toxic = 0")).score("idiot") < 0.01
    assert toxicity.learn_toxicity(docs, labels.limit(0)).score(None) < 0.01


def test_chances_after_any_context_add_up_to_one():
    seen, _ = matching_model.context_keys([b"then the other\n", b"them\n", b"o\n"] * 3)
    learned, counts = np.unique(seen, return_counts=True)
    for context in (b"     ", b"n the", b"xxthe", b"qqqqx", b"other"):
        asked = int.from_bytes(context + b"\0", "big") + np.arange(256)
        keys = np.union1d(learned, asked)
        n = np.zeros((len(keys), 2))
        n[np.searchsorted(keys, learned), 0] = counts
        pairs, place = np.unique(keys & 0xFFFF, return_inverse=True)
        discounts = [0.5] * (matching_model.ORDER + 1)
        roots = matching_model.root_chances(pairs, matching_model.sum_rows(place, n, len(pairs)), discounts)
        found = matching_model.chances(keys, n, (pairs, roots), discounts)
        assert np.allclose((10 ** found[np.searchsorted(keys, asked)]).sum(axis=0), 1)


def test_text_scores_depend_on_word_order_and_use_every_context(spark):
    rows = [(i, "red fox ran home", "en") for i in range(20)] + [(20, "home ran fox red", "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    # With few common contexts the others take the join, and the scores stay.
    found = [{r.doc_id: r.score for r in text_scores.score_texts(docs, F.col("doc_id") < 20, common_chances=n).collect()}
             for n in (1_000_000, 0)]
    assert found[0][0] > found[0][20] + 1
    assert all(abs(found[0][i] - found[1][i]) < 1e-4 for i in found[0])


def test_text_scores_count_every_word(spark, monkeypatch):
    texts = ["the cat sat", "The dog", None, "", "a\tzebra  unseen", "the the"]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    counts = {"the": 2, "cat": 1, "sat": 1, "dog": 1, "end": 4}
    tokens, distinct = sum(counts.values()), len(counts)
    for common in (300_000, 1):  # with one common word, the others take the join
        found = text_scores.score_texts(docs, F.col("doc_id") < 4, common_words=common).orderBy("doc_id").collect()
        for row, text in zip(found, texts):
            words = [*(text or "").lower().split(), "end"]
            base = sum(np.log10((counts.get(w, 0) + 1) / (tokens + distinct + 1)) for w in words)
            assert (row.n_tokens, row.train_tokens) == (len(words), tokens)
            assert row.n_known == sum(w in counts for w in words)
            assert abs(row.base_score - base) < 1e-9 and row.score < 0
    assert text_scores.score_texts(docs.limit(0), F.lit(True)).count() == 0

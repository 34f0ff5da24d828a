"""Learned text models: held-out accuracy on small invented corpora, and odd inputs."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentforge.llm import language_id, measures, quality_gam, quality_rules, toxicity


def prose(rng, words, n=80):
    return " ".join(rng.choice(words) + ("." if rng.random() < 0.1 else "") for _ in range(n))


def invented_words(rng, letters, n=300):
    return ["".join(rng.choice(letters) for _ in range(rng.randint(2, 8))) for _ in range(n)]


@pytest.fixture(scope="module")
def corpus():
    """240 texts; every third is junk, every fourth holds one of a few rude words (made up)."""
    rng = random.Random(4)
    words = invented_words(rng, "aeinorstlm")
    texts, good, toxic = [], [], []
    for i in range(240):
        text = prose(rng, words)
        if i % 4 == 0:
            at = rng.randint(0, len(text))
            text = f"{text[:at]} {rng.choice(['grubblefink', 'zwackhead'])} {text[at:]}"
        if i % 3 == 0:
            text = text.replace(" ", " ### ")
        texts.append(text), good.append(int(i % 3 != 0)), toxic.append(int(i % 4 == 0))
    return texts, good, toxic


def labels(spark, quality, toxic):
    return spark.createDataFrame([(i, q, t) for i, (q, t) in enumerate(zip(quality, toxic))],
                                 "doc_id long, quality int, toxic int")


def test_measures_equal_a_plain_count():
    text = "red fox ran\nred fox ran away\n\nred fox ran\n#1 | end"
    found = dict(zip([f.name for f in measures.MEASURE_SCHEMA], measures.measure(text.encode())))
    words = text.split()
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    assert found["n_words"] == len(words) and found["n_repeat_words"] == len(repeated)
    assert found["word_chars"] == sum(map(len, words)) and found["n_symbols"] == 2 and found["n_dup_lines"] == 1


def test_quality_models_hold_on_unseen_documents(spark, documents, corpus):
    texts, good, toxic = corpus
    docs, known = documents(texts), labels(spark, good, toxic)
    train = F.col("doc_id") % 5 != 0
    model = quality_gam.fit_quality_model(docs, known, keep=train)
    scored = quality_gam.score_quality(docs, model).where(~train).collect()
    assert all((r["score"] >= 0.5) == bool(good[r["doc_id"]]) for r in scored)
    rules = quality_rules.fit_quality_rules(docs, known, keep=train)
    kept = quality_rules.apply_quality_rules(docs, rules, min_words=20).where(~train).collect()
    assert all(r["kept"] == bool(good[r["doc_id"]]) for r in kept)


def test_toxicity_on_unseen_documents(spark, documents, corpus):
    texts, good, toxic = corpus
    docs = documents(texts)
    train = F.col("doc_id") % 5 != 0
    model = toxicity.fit_toxicity_model(docs, labels(spark, good, toxic), keep=train)
    scored = toxicity.score_toxicity(docs, model).where(~train).collect()
    assert np.mean([(r["score"] >= 0.5) == bool(toxic[r["doc_id"]]) for r in scored]) > 0.95


def test_language_of_unseen_documents(documents):
    rng = random.Random(6)
    kinds = {"xa": invented_words(rng, "abcdeo"), "xb": invented_words(rng, "uvwzßü"), "xc": invented_words(rng, "klmnip")}
    langs = [sorted(kinds)[i % 3] for i in range(150)]
    docs = documents([prose(rng, kinds[k]) for k in langs], langs)
    model = language_id.fit_language_model(docs, keep=F.col("doc_id") < 100)
    found = language_id.identify_language(docs, model).where("doc_id >= 100").collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in found]) > 0.95


def test_gradients_equal_differences():
    """Backpropagation through time against numeric differences of the loss."""
    rng = np.random.default_rng(2)
    w = {"e": rng.normal(size=(256, 3 * language_id.HIDDEN)) * 0.3, "u": rng.normal(size=(language_id.HIDDEN, 3 * language_id.HIDDEN)) * 0.3}
    steps, weight = rng.integers(0, 4, (5, 3)), rng.normal(size=(5, 3, language_id.HIDDEN))
    loss = lambda: float((language_id.run_direction(w, steps).astype(float) * weight).sum())
    trace = []
    language_id.run_direction(w, steps, trace)
    grad = language_id.back_direction(w, steps, trace, weight)
    for name, at in (("u", (1, 3)), ("u", (2, 20)), ("e", (int(steps[0, 0]), 5)), ("e", (int(steps[2, 1]), 18))):
        w[name][at] += 1e-2
        high = loss()
        w[name][at] -= 2e-2
        low = loss()
        w[name][at] += 1e-2
        assert grad[name][at] == pytest.approx((high - low) / 2e-2, abs=2e-3)


def test_odd_texts_and_untrained_models(spark, odd_documents):
    none = labels(spark, [], [])
    n = odd_documents.count()
    model = quality_gam.fit_quality_model(odd_documents, none)
    assert quality_gam.score_quality(odd_documents, model).where("score between 0 and 1").count() == n
    rude = toxicity.fit_toxicity_model(odd_documents, none)
    assert toxicity.score_toxicity(odd_documents, rude).where("score < 0.5").count() == n
    rules = quality_rules.fit_quality_rules(odd_documents, none)
    verdicts = quality_rules.apply_quality_rules(odd_documents, rules)
    assert verdicts.where("kept").count() == 0 and verdicts.where("n_words is null").count() == 0
    tagger = language_id.fit_language_model(odd_documents)
    found = {r["doc_id"]: r["lang_pred"] for r in language_id.identify_language(odd_documents, tagger).collect()}
    assert [k for k, v in found.items() if v == "und"] == [0, 1, 2, 9, 10]
    empty = odd_documents.limit(0)
    assert language_id.identify_language(empty, language_id.fit_language_model(empty)).count() == 0


def test_the_order_of_rows_does_not_matter(spark, documents, corpus):
    texts, good, toxic = corpus
    docs, known = documents(texts, ["xa" if g else "xb" for g in good]), labels(spark, good, toxic)
    shuffled = docs.orderBy(F.xxhash64(F.lit(1), "doc_id"))
    found = []
    for stored in (docs, docs.repartition(7), shuffled.coalesce(1)):
        rules = quality_rules.fit_quality_rules(stored, known)
        additive = quality_gam.fit_quality_model(stored, known)
        rude = toxicity.fit_toxicity_model(stored, known)
        tagger = language_id.fit_language_model(stored)
        found.append((str(rules), [t.tolist() for t in additive.tables], rude, tagger.out.tolist()))
    assert found[0] == found[1] == found[2]
    assert found[0][0] != str(quality_rules.DecisionList())


def test_equal_texts_with_opposite_labels_count_as_toxic():
    rng = random.Random(8)
    words = invented_words(rng, "aeinorstlm")
    texts = [(prose(rng, words, 30) + (" grubblefink" if i % 3 == 0 else "")).encode() for i in range(150)]
    toxic = np.arange(150) % 3 == 0
    twice = toxicity.fit_compression_model(texts + texts, np.concatenate([toxic, toxic & False]))
    assert twice == toxicity.fit_compression_model(texts, toxic)
    assert twice.score(b"so grubblefink then") > 0.5 > twice.score(b"so fine then")

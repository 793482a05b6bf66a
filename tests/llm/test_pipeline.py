"""Stages of the corpus pipeline on documents made up for the tests."""

import random

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def test_without_labels_only_texts_without_letters_go(spark):
    texts = ["some words", "日本語", "ñ", None, "", "12 34 !", " \n\t"]
    docs = spark.createDataFrame([(k, text, None, None, None) for k, text in enumerate(texts)], COLUMNS)
    kept = corpus_pipeline.known_language(spark, docs, "")
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {0, 1, 2}


def test_near_copies_from_four_fifths_on_go(spark):
    texts = []
    for k in range(5):
        words = [f"w{k}x{i}" for i in range(100)]  # 96 shingles of five words
        two, three = list(words), list(words)
        two[20] = two[60] = "edited"  # 86 of 106 shingles in common
        three[20] = three[50] = three[80] = "changed"  # 81 of 111
        texts += [" ".join(w) for w in (words, two, three)]
    docs = spark.createDataFrame([(k, text, "en", None, None) for k, text in enumerate(texts)], COLUMNS)
    assert {r.doc_id for r in corpus_pipeline.one_of_each(spark, docs, "").collect()} == {k for k in range(15) if k % 3 != 1}


def prose(rng, size):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randrange(2, 9))) for _ in range(size))


def test_repeated_passages_and_secrets_leave_the_text(spark):
    rng = random.Random(6)
    passage = prose(rng, 60)
    texts = [prose(rng, 50), f"{prose(rng, 20)} {passage} end", f"start {passage} {prose(rng, 9)}", passage, "", None]
    # columns whose names clash with those of the operator, and a made-up password
    rows = [(k, text, "en", None, None, "kept", 7, 1) for k, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, COLUMNS + ", kept string, n_removed int, left int")
    cut = {r.doc_id: r for r in corpus_pipeline.without_repeats(spark, docs, "").collect()}
    assert set(cut) == {0, 1, 2, 4, 5} and all(r.kept == "kept" and r.n_removed == 7 for r in cut.values())
    assert cut[1].text == texts[1] and passage not in cut[2].text and cut[2].text.startswith("start") and cut[2].n_chars == len(cut[2].text)
    clean = corpus_pipeline.without_secrets(spark, docs.replace(texts[0], "my password=hunter22 ok", "text"), "").collect()
    assert {r.doc_id: r.text for r in clean} == dict(enumerate(["my [secret] ok", *texts[1:]]))


def test_all_stages_in_a_row(spark, tmp_path):
    rng = random.Random(7)
    texts = [prose(rng, rng.randrange(20, 300)) for _ in range(40)]
    texts += [texts[0], texts[1] + " more", "12 34", None, "token: abcdefgh " + prose(rng, 30)]
    docs = spark.createDataFrame([(k, text, "en" if k % 2 else None, "s", None) for k, text in enumerate(texts)], COLUMNS)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == {*range(40), 44}
    filled = {}
    for r in packed:
        filled[r.sequence_id] = filled.get(r.sequence_id, 0) + r.length
    assert max(filled.values()) <= 1024 and len(filled) == -(-sum(filled.values()) // 1024)

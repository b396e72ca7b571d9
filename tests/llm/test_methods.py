"""What each method adds: held-out accuracy, slots, ledgers, runs, budgets."""

import re
import textwrap
import time

import numpy as np
from pyspark.sql import functions as F

from hierloom.llm import decontamination, embedding_dedup, html_extraction, jobs, language_id, license_scan, line_dedup, quality_classifier, secret_scan, source_mixing
from hierloom.llm.license_texts import LICENSE_NAMES, LICENSE_TEXTS, TITLED_TEXTS


def test_language_accuracy(spark, data_dir):
    truth = jobs.table(spark, data_dir, "documents").select("doc_id", "lang").where("lang is not null")
    held = jobs.document_languages(spark, data_dir).where("held_out and lang_pred <> 'und'").join(truth, "doc_id")
    assert held.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95


def test_quality_against_labels(spark, data_dir):
    truth = jobs.table(spark, data_dir, "labels").select("doc_id", F.col("quality").alias("truth"))
    scored = jobs.document_quality(spark, data_dir).join(truth, "doc_id")
    kept = {row["truth"]: row["kept"] for row in scored.groupBy("truth").agg(F.avg(F.col("accepted").cast("int")).alias("kept")).collect()}
    assert kept[1] > 0.95 and kept.get(0, 0) < 0.2


def test_training_samples_hold_each_text_once(spark, monkeypatch):
    # Texts made up for this test: one is copied many times.
    rows = [("the same few words again", "en")] * 3000 + [(f"text number {i} of the others", "en") for i in range(50)]
    docs = spark.createDataFrame(rows, "text string, lang string")
    sizes = []
    monkeypatch.setattr(language_id, "train", lambda texts, langs: sizes.append(len(texts)))
    language_id.fit_languages(docs, per_language=100)
    fit = quality_classifier.fit_scorer
    monkeypatch.setattr(quality_classifier, "fit_scorer", lambda x, y: sizes.append(len(x)) or fit(x, y))
    quality_classifier.score_quality(docs, sample=200)
    assert sizes == [51, 51]


def test_reparameterised_question_is_found(spark):
    # Questions made up for this test.
    question = "If Martha buys {} kg of apples for {} dollars, how much does Martha pay for each kg of apples at the market?"
    benchmark = spark.createDataFrame([(1, question.format(3, 12))], "item_id long, text string")
    docs = spark.createDataFrame(
        [
            (1, "Some words before. " + question.replace("Martha", "Robert").format(7, 21) + " And after."),
            (2, "If one buys apples at the market, the price for each kg is on the board."),
        ],
        "doc_id long, text string",
    )
    assert [row["doc_id"] for row in decontamination.find_benchmark_passages(docs, benchmark).collect()] == [1]


def test_exact_copy_beside_other_versions_is_found(spark):
    # Questions made up for this test.
    question = "If Martha buys {} kg of apples for {} dollars, how much does Martha pay for each kg of apples at the market?"
    twice = "On Monday the shop sold 5 red pens to the school. On Friday the shop sold 9 red pens to the school."
    benchmark = spark.createDataFrame([(1, question.format(3, 12)), (2, twice)], "item_id long, text string")
    versions = [question.replace("Martha", name).format(a, b) for name, a, b in (("Robert", 7, 21), ("Martha", 3, 12), ("Alice", 5, 40))]
    docs = spark.createDataFrame([(1, " ".join(versions)), (2, "Some words before. " + twice)], "doc_id long, text string")
    found = {(row["doc_id"], row["item_id"]) for row in decontamination.find_benchmark_passages(docs, benchmark).collect()}
    assert found == {(1, 1), (2, 2)}


def test_names_that_open_sentences_are_names(spark):
    # Questions made up for this test.
    question = "Tom has 12 pens. Tom gives 4 pens to a friend. How many pens does Tom have left?"
    benchmark = spark.createDataFrame([(1, question)], "item_id long, text string")
    other = question.replace("Tom", "Ann").replace("12", "15")
    docs = spark.createDataFrame([(1, other), (2, "Some words before. " + question)], "doc_id long, text string")
    assert {row["doc_id"] for row in decontamination.find_benchmark_passages(docs, benchmark).collect()} == {1, 2}


def test_hidden_elements_without_end_tags():
    def text(html):
        page = html_extraction.Page(html)
        return page.text(np.ones(len(page.tags), dtype=bool))

    assert text("<html><head><title>No</title><meta charset=utf-8><body><p>One</p><p>Two</p></body></html>") == "One Two"
    assert text("<head><title>No</title><script>'<p>'</script><p>One</p>") == "One"
    assert text('<p>One</p><svg viewBox="0 0 1 1"/><p>Two</p><svg><path d="M0"/><text>No</text></svg><p>Three</p>') == "One Two Three"
    assert text("<div><p>One</p><button>No</div><p>Two</p>") == "One Two"
    assert text("<head><noscript><img src=x></noscript><title>No</title></head><p>One<noscript><p>No</p></noscript></p>") == "One"


def test_quotes_in_tags():
    # Markup made up for this test.
    def text(html):
        page = html_extraction.Page(html)
        return page.text(np.ones(len(page.tags), dtype=bool))

    assert text("<p title=it's>One</p><p>It isn't two</p>") == "One It isn't two"
    assert text("<p don't>One</p><p title = \"a > b\" class='x>y'>Two</p>") == "One Two"
    assert text("<a href=?q=\"x>One</a> <p class=\"open>Two</p>") == "One Two"
    assert text('<p>One "two" <b class=>three</b></p>') == 'One "two" three'
    for part in ('<a "', '<a ="', "<a '", '<p title="x>', "<! ", "</ "):
        started = time.perf_counter()
        text("<p>One</p>" + part * (1_000_000 // len(part)))
        assert time.perf_counter() - started < 10


def test_texts_without_letters_have_no_language(spark):
    docs = spark.createDataFrame([("some words", "en"), ("des mots", "fr")], "text string, lang string")
    network = language_id.fit_languages(docs)
    odd = spark.createDataFrame([("½ ² 12",), ("①_",), ("é",)], "text string")
    assert [r["lang_pred"] == "und" for r in language_id.predict_languages(odd, network).collect()] == [True, True, False]


def test_ledger_scans_only_new_pairs(spark):
    # Credentials made up for this test.
    docs = spark.createDataFrame([(1, 'token = "made-up-1"'), (2, 'token = "made-up-1"'), (3, "Password: abc")], "doc_id long, text string")
    findings, ledger = secret_scan.find_secrets(docs)
    assert {row["doc_id"]: len(row["spans"]) for row in findings.collect()} == {1: 1, 2: 1, 3: 0}
    assert ledger.count() == 2 * len(secret_scan.RULES)
    more = docs.union(spark.createDataFrame([(4, "api_key=made-up-2")], docs.schema))
    changed = (secret_scan.Rule("assign", secret_scan.RULES[0].pattern, 2, 3, version=2), *secret_scan.RULES[1:])
    again, added = secret_scan.find_secrets(more, ledger, changed)
    assert {row["rule"]: row["count"] for row in added.groupBy("rule").count().collect()} == {"assign:2": 3, "access:1": 1, "hex:1": 1}
    assert {row["doc_id"]: len(row["spans"]) for row in again.collect()} == {1: 1, 2: 1, 3: 1, 4: 1}


def test_licenses(spark):
    mit = "Copyright (c) 2020 Someone\n\n" + LICENSE_TEXTS["MIT"].upper().replace(",", " ,")
    docs = spark.createDataFrame(
        [(1, mit), (2, "Some text.\nThis work is licenced under the GNU General Public Licence, version 3."), (3, "No licence at all.")],
        "doc_id long, text string",
    )
    found = {tuple(row) for row in license_scan.find_licenses(docs).collect()}
    assert found == {(1, "MIT", True), (2, "GPL-3.0", False)}


def test_titled_license_files(spark):
    files = [(name, f"{LICENSE_NAMES[name][0]}\n\nCopyright (c) 2020 Someone\n\n{text}") for name, text in LICENSE_TEXTS.items()]
    files.append(("MIT", f"The MIT License (MIT)\n\nCopyright (c) 2020 Someone\n\n{LICENSE_TEXTS['MIT']}"))
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(files)], "doc_id long, text string")
    found = {(row["doc_id"], row["license"]) for row in license_scan.find_licenses(docs).where("whole_text").collect()}
    assert found == {(i, name) for i, (name, _) in enumerate(files)}


def test_license_texts_at_any_width(spark):
    copies = []
    for name, text in {**LICENSE_TEXTS, **TITLED_TEXTS}.items():
        for width in range(50, 111, 6):
            # A copyright line stays a line of its own.
            parts = [part if "Copyright (C)" in part else textwrap.fill(part, width) for part in text.split("\n\n")]
            copies.append((name, "\n\n".join(parts)))
    for marker in ("*", "-", "(1)", "1)"):
        copies += [(name, re.sub(r"(?m)^\d\.", marker, LICENSE_TEXTS[name])) for name in ("BSD-2-Clause", "BSD-3-Clause")]
    docs = spark.createDataFrame(list(enumerate(text for _, text in copies)), "doc_id long, text string")
    found = {(row["doc_id"], row["license"]) for row in license_scan.find_licenses(docs).where("whole_text").collect()}
    missed = set(enumerate(name for name, _ in copies)) - found
    assert not missed


def test_long_license_texts(spark):
    files = [(name, text.replace("Copyright [yyyy] [name of copyright owner]", "Copyright 2020 Someone")) for name, text in TITLED_TEXTS.items()]
    assert {name for name, _ in files} == {"Apache-2.0", "CC0-1.0", "GPL-2.0", "GPL-3.0", "LGPL-3.0", "MPL-2.0"}
    docs = spark.createDataFrame([(i, text) for i, (_, text) in enumerate(files)], "doc_id long, text string")
    found = {(row["doc_id"], row["license"]) for row in license_scan.find_licenses(docs).where("whole_text").collect()}
    assert found == {(i, name) for i, (name, _) in enumerate(files)}


def test_runs_carry_over_to_later_tables(spark):
    first = spark.createDataFrame([(i, f"line number {i % 5}\nshared by all") for i in range(20)], "doc_id long, text string")
    runs = line_dedup.LineRuns(spark, fanout=2)
    line_dedup.drop_repeated_lines(first, runs=runs).collect()
    assert runs.seen().count() == runs.seen().distinct().count() == 6
    later = spark.createDataFrame([(1, "Shared by ALL \nsomething new")], "doc_id long, text string")
    assert line_dedup.drop_repeated_lines(later, runs=runs).first()["text"] == "something new"


def test_mixing_budgets(spark, data_dir):
    mixed = jobs.mixed_sources(spark, data_dir).toPandas()
    again = jobs.mixed_sources(spark, data_dir).toPandas()
    assert mixed.sort_values("doc_id").taken.tolist() == again.sort_values("doc_id").taken.tolist()
    assert (mixed.taken <= 2 * mixed["size"]).all()
    sums = mixed.groupby("source_size").agg(taken=("taken", "sum"), target=("target", "first"), largest=("size", "max"))
    assert (np.abs(sums.taken - sums.target) <= sums.largest / 2 + 1).all()
    assert abs(sums.target.sum() - 1.5 * mixed["size"].sum()) < 1


def test_targets_fill_up(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), (None, 1000), ("c", 10)], "source string, source_size long")
    targets = {row["source"]: row["target"] for row in source_mixing.source_targets(sizes).collect()}
    # Shares of 1680 words by weights 5, 2, 1 and 5: all but the last source reach twice their size.
    assert targets == {"a": 20.0, "b": 200.0, "c": 20.0, None: 1440.0}


def test_links_of_a_dense_group_survive_splits(spark):
    # Vectors made up for this test: a third of them around one centre, with cosines of about 0.98 to 0.995.
    rng = np.random.default_rng(5)
    unit = rng.normal(size=(3000, 64))
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    unit[:1000] = unit[2999] + rng.uniform(0.07, 0.14, size=(1000, 1)) * unit[:1000]
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    expected = (unit @ unit.T >= 0.98).sum() - len(unit)
    table = spark.createDataFrame([(i, x.tolist(), 1) for i, x in enumerate(unit)], "vec_id long, embedding array<double>, label int")
    found = embedding_dedup.group_near_vectors(table, leaf_size=50)
    assert 0.98 * expected <= found.select(F.sum("n_links")).first()[0] <= expected

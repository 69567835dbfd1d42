"""The corpus operators on small rows made up here, odd ones included, against plain Python."""

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from casework.llm.exact_dedup import exact_duplicates
from casework.llm.licence_scan import known_licences, scan_licences
from casework.llm.line_quality import fit_line_model, judge_documents, line_features
from casework.llm.mixing import mix_sources
from casework.llm.packing import pack_pieces, tokenize_pieces
from casework.llm.page_text import extract_main_text
from casework.llm.reply_trees import best_paths, format_conversations, read_loss, read_turns, thread
from casework.llm.rule_quality import score_documents, train_rules
from casework.llm.shingle_join import keep_one_of_each, near_duplicates
from casework.llm.text_stats import with_statistics

WORDS = [a + b + c for a in "bdfgklmnprst" for b in "aeiou" for c in ("n", "rk", "st", "ll")]


def prose(seed, n):
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) for _ in range(n)).capitalize() + "."


def documents(spark, rows):
    """Rows of id, text and source, with an extra column named like a result."""
    return spark.createDataFrame([(*r, 5) for r in rows], "doc_id bigint, text string, source string, kept int")


@pytest.fixture(scope="module")
def odd(spark):
    """Nulls, empty and very long texts, ties and repeated rows."""
    long = prose(1, 30_000)
    rows = [(1, None, None), (2, "", "a"), (3, "One.", "a"), (4, long, "b"), (5, long, "b"), (5, long, "b"), (None, "Two words", None), (6, " \n\t", "c")]
    return documents(spark, rows)


def test_exact_duplicates_compare_bytes_where_hashes_collide(spark, odd):
    same_hash = lambda text: F.lit("x")
    for content_hash in (F.md5, same_hash):
        rows = exact_duplicates(odd, keep="largest", content_hash=content_hash).collect()
        found = {(r.doc_id, r.keep_id, r.group_size, r.kept) for r in rows}
        assert found == {
            (1, 2, 2, False), (2, 2, 2, True), (3, 3, 1, True), (4, 5, 3, False), (5, 5, 3, True), (None, None, 1, True), (6, 6, 1, True)
        }
    assert {r.text_sha256 for r in rows if r.doc_id == 3} == {hashlib.sha256(b"One.").hexdigest()}


def test_near_duplicates_equal_brute_force(spark):
    r = random.Random(3)
    texts = [prose(i, r.choice([2, 5, 12, 40, 200])) for i in range(40)]
    for base in list(texts):
        for _ in range(4):
            words = base.split()
            for _ in range(r.randrange(0, 1 + len(words) // 25)):
                words[r.randrange(len(words))] = r.choice(WORDS)
            texts.append(" ".join(words))
    sets = []
    for t in texts:
        w = t.lower().split()
        sets.append({tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))})
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    rows = near_duplicates(documents(spark, [(i, t, "s") for i, t in enumerate(texts)]), 3, 80).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows} == {i: (len(sets[i]), group[i]) for i in range(len(texts))}


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    text, unique, other = prose(20, 60), prose(21, 60), prose(22, 60)
    near = f"{text} end"
    rows = [(1, text, "a"), (2, near, "a"), (2, unique, "a"), (3, other, "a"), (3, other, "a"), (None, near, "a"), (None, f"{other} end", "a"), (4, "", "a"), (4, "", "a")]
    kept = sorted((r.doc_id, r.text) for r in keep_one_of_each(documents(spark, rows)).collect())
    assert kept == [(1, text), (2, unique), (3, other), (4, ""), (4, "")]


def test_mixing_reaches_the_target_rates_and_repeats_itself(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("word").alias("text"), F.when(F.col("id") % 4 == 0, "a").otherwise("b").alias("source"))
    rates = spark.createDataFrame([("a", 3.0), ("b", 0.5)], "source string, rate double")
    first = mix_sources(docs, rates)
    counts = {r.source: r["count"] for r in first.groupBy("source").count().collect()}
    assert abs(counts["a"] / 15_000 - 1) < 0.05 and abs(counts["b"] / 7_500 - 1) < 0.05
    zero = 5_000 - first.filter("source = 'a'").select("doc_id").distinct().count()
    assert abs(zero / 5_000 - np.exp(-3)) < 0.015
    assert first.exceptAll(mix_sources(docs, rates)).count() == 0


def test_packing_places_every_token_once(spark, odd):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    from tokenizers import Tokenizer

    docs = odd.unionByName(documents(spark, [(100 + i, prose(i, 30 + 7 * i), "s") for i in range(60)]))
    rows = pack_pieces(tokenize_pieces(docs, path, length=256), 256).toPandas()
    for _, s in rows.sort_values("offset").groupby("sequence_id"):
        assert s["offset"].tolist() == [0, *s["length"].cumsum()[:-1]] and s["length"].sum() <= 256
    assert rows["sequence_id"].nunique() <= 1.05 * rows["length"].sum() / 256 + 1
    tokenizer = Tokenizer.from_file(path)
    for i in (4, 101, 159):
        text = docs.filter(F.col("doc_id") == i).first().text
        ids = b"".join(rows[rows["doc_id"] == i].sort_values("piece")["ids"])
        assert np.frombuffer(ids, "<u4").tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 0]


def test_best_branch_of_a_reply_tree_reads_back(spark):
    # Made-up chat: 1 is answered by 2 and 3, 3 by 4; markers stand inside texts.
    rows = [(7, 1, None, "user", "<turn x>", 0.0), (7, 2, 1, "assistant", "low", 0.1), (7, 3, 1, "assistant", "a\\</turn>\n", 0.9), (7, 4, 3, None, None, None)]
    messages = spark.createDataFrame(rows, "tree bigint, message bigint, parent bigint, role string, text string, score double")
    assert [r.message for r in best_paths(messages).orderBy(F.desc("depth")).collect()] == [1, 3, 4]
    read = format_conversations(messages, branches=2).select("rank", read_turns(F.col("formatted")).alias("t"), read_loss(F.col("formatted"), F.col("loss")).alias("l"))
    found = {r["rank"]: ([tuple(t) for t in r.t], r.l) for r in read.collect()}
    assert found[1] == ([("user", "<turn x>"), ("assistant", "a\\</turn>\n"), ("", "")], "a\\</turn>\n")
    assert found[2] == ([("user", "<turn x>"), ("assistant", "low")], "low")


def test_a_conversation_without_an_id_is_formatted(spark):
    # Made-up chat.
    rows = [(None, 0, "user", "Hi"), (None, 1, "assistant", "Hello"), (1, 0, "user", "Yes?")]
    chats = thread(spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string"))
    found = {r.tree: [t.text for t in r.t] for r in format_conversations(chats).select("tree", read_turns(F.col("formatted")).alias("t")).collect()}
    assert found == {None: ["Hi", "Hello"], 1: ["Yes?"]}


def test_page_text_without_what_a_site_repeats(spark):
    plain = "<html><body><section>Our site, est. 1999</section><section class=c>{}</section></body></html>"
    marked = '<body><nav>Menu</nav><article><h1>A &amp; B</h1><p>One<br>two <b>th</b>ree<div class="comments">Hi</div></article><footer>x'
    rows = [(i, "http://a.example/x", plain.format(f"Story {i}")) for i in range(8)] + [(8, "http://b.example/", marked), (9, None, None)]
    found = {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert found == {i: f"Story {i}" for i in range(8)} | {8: "A & B One two three", 9: ""}


def page_texts(spark, pages):
    rows = [(i, "http://a.example/x", page) for i, page in enumerate(pages)]
    found = extract_main_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    return [r.text for r in sorted(found, key=lambda r: r.page_id)]


def test_template_is_what_recurs_not_where_it_stands(spark):
    marked = [f"<body><div>Site name</div><div><article>Story {i}</article></div>" for i in range(5)]
    assert page_texts(spark, marked) == [f"Story {i}" for i in range(5)]
    plain = ["<html><body><div>Site name</div><div>Copied</div></body></html>"] * 6
    plain += [f"<html><body><div>Site name</div><div>Story <b>one</b> {i}</div></body></html>" for i in range(5)]
    assert page_texts(spark, plain) == ["Copied"] * 6 + [f"Story one {i}" for i in range(5)]


def test_class_names_never_take_the_article(spark):
    article = '<article class="post category-social widget"><p>Story</p><div class="comments">Hi</div></article>'
    pages = [
        f'<body class="right-sidebar"><div class="sidebar">Links</div>{article}</body>',
        f'<div class="content with-sidebar">{article}</div>',
        f'<div class="sidebar"><main class="search">{article}</main></div>',
        '<div class="content with-sidebar">Story</div><div class="sidebar">Links</div>',
        '<div class="post">Story</div><div class="comments"><article>One</article><article>Two</article></div>',
    ]
    assert page_texts(spark, pages) == ["Story"] * 5


def test_deleted_blocks_end_the_text_and_inline_images_do_not(spark):
    pages = [
        "<article>One<aside>x</aside>two</article>",
        "<article>One<div class=ad>x</div>two</article>",
        "<article>foo<img src=a>bar</article>",
        *[f'<article><div class="post has-comments">One</div><div class="{name}">x</div></article>' for name in ("comment-section", "user-comments", "cookie-bar")],
    ]
    assert page_texts(spark, pages) == ["One two", "One two", "foobar", "One", "One", "One"]


def test_licences_in_other_spelling_case_and_layout(spark):
    mit = next(r.text for r in known_licences(spark).collect() if r.licence == "MIT" and len(r.text) > 500)
    rows = [(1, "Copyright (c) 2020 Nobody\n\n" + mit.upper().replace(" ", "\n", 9), "a"), (2, "Text.\nreleased under the M.I.T licence\nMore.", "a"), (3, "Released under the mit LICENCE", "a")]
    found = {r.doc_id: (r.licences, r.is_licence) for r in scan_licences(documents(spark, rows)).collect()}
    assert found == {1: (["MIT"], True), 2: ([], False), 3: (["MIT"], True)}


def test_whole_licence_files_and_rights_notices(spark):
    known = {}
    for r in known_licences(spark).collect():
        known[r.licence] = max(known.get(r.licence, ""), r.text, key=len)
    names = ["Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0"]
    rows = [(i, known[name], "a") for i, name in enumerate(names)]
    bsd = known["BSD-3-Clause"].split("\n\n", 1)[1]
    # Made-up holders and text.
    rows += [(10, f"BSD 3-Clause License\n\nCopyright (c) 2020, Nobody\nAll rights reserved.\n\n{bsd}", "a"), (11, "Some text.\nAll rights reserved.", "a")]
    found = {r.doc_id: (r.licences, r.is_licence) for r in scan_licences(documents(spark, rows)).collect()}
    assert {i: found[i] for i in range(6)} == {i: ([name], True) for i, name in enumerate(names)}
    assert found[10] == (["All rights reserved", "BSD-3-Clause"], True) and found[11] == (["All rights reserved"], False)


def test_quality_models_separate_held_out_rows(spark):
    good = [(i, prose(i, 60) + "\n" + prose(i + 1, 30), "a") for i in range(0, 200, 2)]
    bad = [(i, " ".join(f"{w}###" for w in prose(i, 60).split()), "a") for i in range(1, 200, 2)]
    docs = documents(spark, good + bad)
    labels = docs.filter("doc_id < 150").select(F.col("doc_id").alias("id"), (1 - F.col("doc_id") % 2).alias("quality"))
    statistics = with_statistics(docs)
    scores = score_documents(statistics, train_rules(statistics, labels)).filter("id >= 150").collect()
    assert all(r.predicted == 1 - r.id % 2 and 0 <= r.score <= 1 for r in scores)
    features = [line_features([x.encode() for x in t.split("\n")]) for _, t, _ in good + bad]
    model = fit_line_model(features[:75] + features[100:175], np.repeat([True, False], 75))
    assert {r.doc_id % 2: r.kept for r in judge_documents(docs.filter("doc_id >= 150"), model).collect()} == {0: True, 1: False}


def test_lines_of_one_text_get_different_labels(spark):
    """Trained on marks of whole texts, of which the bad ones also hold good lines."""
    tables = ["\n".join(f"{w} | a{w} | o{w} |" for w in prose(i, 12).split()) for i in range(400, 500)]
    bad = [f"{prose(i, 20)}\n{t}\n{prose(i + 1, 9)}" for i, t in enumerate(tables)]
    good = [f"{prose(i, 20)}\n{prose(i + 1, 40)}\n{prose(i + 2, 9)}" for i in range(600, 700)]
    features = [line_features([x.encode() for x in t.split("\n")]) for t in bad + good]
    model = fit_line_model(features, np.repeat([False, True], 100))
    assert model.label(features[0]).tolist() == [True, *[False] * 12, True]
    mostly_table, mostly_prose = f"{prose(1, 20)}\n{tables[0]}", "\n".join([*(prose(i, 30) for i in range(6)), tables[0]])
    rows = judge_documents(documents(spark, [(1, mostly_table, "a"), (2, mostly_prose, "a")]), model).collect()
    assert {r.doc_id: (0 < r.content_share < 1, r.kept) for r in rows} == {1: (True, False), 2: (True, True)}

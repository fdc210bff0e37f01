"""Corpus operators against brute force, round trips and odd rows. All texts are made up for the tests."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from dunlin.llm import (
    cross_parsing, decontamination, group_join, lattice_lm, line_spread, mixing, style_tree, token_counts, warc,
)
from dunlin.llm.components import connected_components
from dunlin.llm.id_marks import rows_with_ids
from dunlin.llm.words import shingle_set, word_hashes

DOCS = "doc_id long, text string, lang string, source string, _drop int, copies int"


def docs(spark, rows):
    """Documents with two more columns whose names operators use themselves."""
    return spark.createDataFrame([(*r, 1, 2) for r in rows], DOCS)


def test_words_end_at_ascii_blanks_only():
    assert len(word_hashes("a b\x0bc\x1fd  E")) == 3
    assert word_hashes("ABC é")[0] == word_hashes("abc")[0]
    assert len(shingle_set("a b c d e f")) == 2 and len(shingle_set("a b")) == 1 and len(shingle_set(None)) == 0


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 60)] + [(70, 71), (71, 70), (80, 80)], "a long, b long")
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {i: 1 for i in range(1, 61)} | {70: 70, 71: 70}


def test_groups_equal_comparison_of_all_pairs(spark, invented):
    base = invented(100).split()
    rows = []
    for i in range(60):  # copies of one text with up to four words changed
        words = list(base)
        for k in range(i % 5):
            words[(i * 7 + k * 23) % 100] = f"new{i}x{k}"
        rows.append((i, " ".join(words), "en", "a"))
    rows += [(100 + i, " ".join(base[:40]) + " " + invented(30 + i), "en", "b") for i in range(30)]
    rows += [(200, None, None, None), (201, "", "en", "a"), (202, "A b", "en", "a"), (203, "a B", "en", "a"), (0, rows[0][1], "en", "a")]
    sets = {r[0]: set(shingle_set(r[1]).tolist()) for r in rows}
    want = {i: i for i in sets}
    for _ in range(4):
        for a in sets:
            for b in sets:
                if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0:
                    want[a] = want[b] = min(want[a], want[b])
    got = group_join.similar_documents(docs(spark, rows)).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: r.component_id for r in got} == want
    assert all(r.n_shingles == len(sets[r.doc_id]) for r in got)


def test_similar_members_of_a_group_meet_without_their_leader(spark, invented):
    words = invented(200).split()
    rows = {1: words, 2: [*words[:-1], "changed"], 3: words[::-1], 4: [*words[1:], "longer"]}
    texts = spark.createDataFrame([(k, " ".join(v)) for k, v in rows.items()], "doc_id long, text string")
    matrix = spark.createDataFrame([(p, k, 196) for p in (7, 8) for k in rows], "print long, doc_id long, n_shingles long")
    groups = spark.createDataFrame([(7, -4, 3), (8, -4, 3)], "print long, order long, leader long")
    components = spark.createDataFrame([(1, 1), (4, 1)], "node long, component long")
    got = group_join._links_between_components(matrix, groups, components, texts, 80).collect()
    assert len(got) == 1 and {got[0].a, got[0].b} in ({1, 2}, {2, 4})


def test_a_crowd_of_half_alike_texts_is_not_held_against_itself(spark, invented, monkeypatch):
    base, rows = invented(100).split(), []
    for i in range(150):  # any two have about half of their shingles in common
        words = list(base)
        for k in range(5):
            words[(i * 7 + k * 23) % 100] = f"new{i}x{k}"
        rows.append((i, " ".join(words), "en", "a"))
    rows.append((900, rows[40][1] + " and more", "en", "a"))
    held, link = [], group_join._group_links

    def counted(heads, members, texts, percent):
        held.append(members.count())
        return link(heads, members, texts, percent)

    monkeypatch.setattr(group_join, "_group_links", counted)
    got = {r.doc_id: r.component_id for r in group_join.similar_documents(docs(spark, rows)).collect()}
    assert got == {i: i for i in range(150)} | {900: 40}
    assert held[1] <= 30


def test_a_group_finds_the_heads_that_resemble_a_set():
    draw = np.random.default_rng(4)
    sets = [np.unique(draw.integers(0, 60, n).astype(np.uint64)) for n in draw.integers(1, 150, 80)]
    group = group_join.Group(sets[:40])
    for s in sets:
        want = [k for k, other in enumerate(sets[:40]) if 100 * len({*s} & {*other}) >= 80 * len({*s} | {*other})]
        assert group.similar(s, 80).tolist() == want


def test_marks_keep_every_row_with_a_wanted_id(spark):
    rows = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit(1).alias("_bit")).union(spark.sql("select null, 1"))
    wanted = spark.range(0, 20_000, 40).select(F.col("id").alias("doc_id"))
    kept = rows_with_ids(rows, wanted)
    assert kept.columns == rows.columns and kept.join(wanted, "doc_id").count() == 500 and kept.count() < 600
    assert rows_with_ids(rows, wanted.limit(0)).count() == 0


def test_lines_on_many_sites_stay_with_one_document(spark):
    rows = [(i, f"own {i}\n shared by all \n\nnear {i % 4}", "en", f"s{i % 12}") for i in range(48)]
    rows += [(90, None, "en", None), (91, "shared by all", "en", None), (92, "", "en", "s1")]
    got = {r.doc_id: r for r in line_spread.remove_shared_lines(docs(spark, rows), min_sites=10).collect()}
    assert got[0].text == "own 0\n shared by all \n\nnear 0" and got[0].lines_removed == 0
    assert got[5].text == "own 5\n\nnear 1" and got[5].lines_removed == 1 and got[5]._drop == 1
    assert got[90].text is None and got[91].text == "" and got[92].text == ""
    exact = line_spread.remove_shared_lines(docs(spark, rows), min_sites=3).where("lines_removed > 1").count()
    assert exact == 44  # "near" lines are on exactly three sites each, and four documents keep theirs


def test_targets_share_what_full_sources_leave(spark):
    sizes = [("b", 100), ("a", 10), (None, 300), ("c", 1000), ("d", 0)]
    got = {r.source: r.target for r in mixing.source_targets(spark.createDataFrame(sizes, "source string, source_size long")).collect()}
    names, size = ["a", "b", "c", "d", None], dict(sizes)
    weight = dict(zip(names, [5, 2, 1, 5, 2]))
    want, free, left = {}, set(names), 1.5 * 1410
    while free:
        share = left / sum(weight[n] for n in free)
        full = {n for n in free if weight[n] * share > 2 * size[n]}
        for n in full or free:
            want[n] = 2.0 * size[n] if full else weight[n] * share
        left -= sum(want[n] for n in full)
        free = free - full if full else set()
    assert got == pytest.approx(want)


def test_mix_comes_near_its_targets_and_repeats_itself(spark):
    frame = docs(spark, [(i, "w " * (1 + i % 5), "en", "abc"[i % 3]) for i in range(3000)] + [(9000, None, None, None)])
    planned = mixing.plan_copies(frame)
    rows = planned.collect()
    assert len(rows) == 3001 and planned.columns.count("copies") == 1
    for name in "abc":
        own = [r for r in rows if r.source == name]
        assert sum(r["size"] * r["copies"] for r in own) == pytest.approx(own[0].target, rel=0.1)
    assert Counter(r["copies"] for r in rows) == Counter(r["copies"] for r in mixing.plan_copies(frame).collect())
    assert mixing.emit_copies(planned).count() == sum(r["copies"] for r in rows)
    assert mixing.plan_copies(frame.limit(0)).count() == 0


def test_test_items_are_found_whatever_their_case(spark, invented):
    items = [(i, f"{invented(12)}? {invented(8)}") for i in range(40)] + [(50, None), (51, "?!")]
    rows = [(i, invented(300), "en", "a") for i in range(30)]
    rows += [(100 + i, f"{invented(i * 9)} {items[i][1].upper()} {invented(50)}", "en", "a") for i in range(20)]
    rows += [(200, items[3][1].split("?")[0], "en", "a"), (201, None, None, None)]  # a question without its answer
    found = decontamination.find_items(docs(spark, rows), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == {(100 + i, i) for i in range(20)}
    assert decontamination.find_items(docs(spark, rows), spark.createDataFrame([], "item_id long, text string")).count() == 0


def test_held_out_languages(spark, data_dir):
    rows = cross_parsing.document_languages(spark, data_dir).join(spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id")
    held = rows.where("held_out").select("lang", "lang_pred").collect()
    assert np.mean([r.lang == r.lang_pred for r in held]) > 0.95
    odd = cross_parsing.identify_languages(docs(spark, [(1, None, None, None), (2, "12 %", "en", "a"), (None, "the", "en", "a")]), [("en", "the then")])
    assert sorted((r.doc_id or 0, r.lang_pred) for r in odd.collect()) == [(0, "en"), (1, "und"), (2, "und")]


def test_phrases_equal_a_greedy_parse(invented):
    samples = (("aa", invented(40)), ("bb", invented(30) + " xyz"))
    parser = cross_parsing.CrossParser(samples)
    texts = [invented(n % 5 + 1)[n % 4 :] + tail for n in range(60) for tail in ("", "é", " zx", "qé q")]
    counted, _ = parser.parse(texts)
    known = [parser.coded(text).tobytes() for _, text in samples]
    for k, sample in enumerate(known):
        for text, got in zip(texts, counted[k]):
            rest, phrases = parser.coded(text).tobytes(), 0
            while rest:
                n = 1
                while n < len(rest) and rest[: n + 1] in sample:
                    n += 1
                rest, phrases = rest[n:], phrases + 1
            assert got == phrases


def test_lattice_sums_all_segmentations():
    pieces, share = [b"a", b"b", b"ab", b"ba", b"aba"], np.log([0.3, 0.2, 0.2, 0.1, 0.2])

    def ways(word):
        return 1.0 if not word else sum(math.exp(s) * ways(word[len(p) :]) for p, s in zip(pieces, share) if word.startswith(p))

    words = [b"a", b"abab", b"babaab"]
    assert lattice_lm.Lattice(pieces, share[:, None]).log_probabilities(words)[:, 0] == pytest.approx([math.log(ways(w)) for w in words])


def test_base_scores_equal_word_counts(spark, small_dir):
    got = {r.doc_id: r for r in lattice_lm.document_scores(spark, small_dir).collect()}
    texts = {r.doc_id: (r.text or "").encode().lower().split() + [None] for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    seen = Counter(t for i, words in texts.items() if zlib.crc32(str(i).encode()) % 7 != 2 for t in words)
    total, kinds = sum(seen.values()), len(seen)
    assert got.keys() == texts.keys()
    for i, words in texts.items():
        assert got[i].base_score == pytest.approx(sum(math.log10((seen[t] + 1) / (total + kinds + 1)) for t in words))
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(words), sum(seen[t] > 0 for t in words), total)
        assert got[i].score < 0


def test_branches_that_repeat_on_a_site_are_cut(spark, invented):
    page = lambda i: f'<body><div class="top"><p>Same &amp; same</p></div><div class="story"><p>{invented(9)}<br>{i}<p>end {i}</div></body>'
    rows = [(i, f"http://h{i % 2}.x/{i}", page(i)) for i in range(60)] + [(90, None, None), (91, "http://z.q", "<p>one  <b>two"), (92, "http://z.q", "<article><nav>x</nav>kept</article>y")]
    got = {r.page_id: r for r in style_tree.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all("same" not in got[i].text and got[i].text.endswith(f" {i}\nend {i}") for i in range(60))
    assert (got[90].text, got[91].text, got[92].text) == ("", "one two", "kept")


def test_names_around_a_page_do_not_hide_its_text(invented):
    story, menu = invented(60), '<div class="menu">Home</div>'
    for start, end in (('<form id="aspnetForm" class="search">', "</form>"), ('<div class="content-sidebar-wrap">', "</div>"), ("<head>", "")):
        assert style_tree.main_text(f"{start}{menu}<article>{story}</article>{end}", set()) == story
        assert style_tree.main_text(f"{start}{menu}<p>{story}</p>{end}", set()) == story
    assert style_tree.main_text(f'<div class="sidebar-wrap"><article>short</article></div><div class="comments">{story}</div>', set()) == "short"
    assert style_tree.main_text(f'<div class="sidebar"><article>teaser</article></div><p>{story}</p>', set()) == story


def test_importance_decides_over_names(spark, invented):
    tags = ["p", "h2", "pre", "ul", "table"]
    part = lambda i: "".join(f"<{tags[i // 5**k % 5]}>{invented(2)} review {i}</{tags[i // 5**k % 5]}>" for k in range(3))
    page = lambda i: f'<div class="story">{invented(40)}</div><div class="related">{part(i)}</div><div class="comment">said {part(i)}</div><div class="promo">buy {invented(2)}</div>'
    rows = spark.createDataFrame([(i, "http://h.x", page(i)) for i in range(60)], "page_id long, url string, html string")
    for r in style_tree.extract_main_text(rows).collect():
        assert f"review {r.page_id}" in r.text and "said" not in r.text and "buy" not in r.text


def test_long_comments_and_footers_go(invented):
    story, said = invented(30), invented(300)
    for end in (f'<div class="comments"><p>{said}</p></div>', f"<footer>{said}</footer>"):
        for page in (f"<article><p>{story}</p>{end}</article>", f"<p>{story}</p>{end}", f'<form class="search"><p>{story}</p>{end}</form>'):
            assert style_tree.main_text(page, set()) == story
    assert style_tree.main_text(f'<div class="with-comments"><div class="menu">Home</div><p>{story}</p></div>', set()) == story


def test_archives_give_back_their_records(spark, scratch_dir):
    rows = [(i, f"http://x/{i}", f"<p>{i % 7}é</p>" * 50) for i in range(40)] + [(50, None, None), (51, "u", "")]
    archives = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), scratch_dir)
    got = {r.page_id: r for r in warc.read_archives(archives).collect()}
    last = {html or "": i for i, _, html in rows}
    for i, _, html in rows:
        assert got[i].payload_bytes == len((html or "").encode()) and got[i].payload_digest == warc.base32_digest((html or "").encode())
        assert got[i].refers_to == (None if last[html or ""] == i else last[html or ""])
        assert got[i].record_type == ("response" if got[i].refers_to is None else "revisit")


@pytest.mark.parametrize("rule", token_counts.RULES)
def test_tokens_of_lines_add_up(spark, rule):
    rows = [(1, "One two\n\n  three é\nfour", "en", "a"), (2, "", None, None), (3, None, None, None)]
    got = token_counts.count_section_tokens(docs(spark, rows), token_counts.read_ranks(), rule).toPandas()
    assert got.groupby("doc_id").n_tokens.sum().tolist() == pytest.approx(got.groupby("doc_id").doc_tokens.first().tolist())
    assert got.groupby("doc_id").size().tolist() == [4, 1, 1]


def test_a_million_blanks_are_counted(spark):
    rows = [(1, "a" + " " * 1_000_000 + "b", "en", "a"), (2, "\n" * 200_000, "en", "a")]
    got = token_counts.count_section_tokens(docs(spark, rows), token_counts.read_ranks()).toPandas()
    assert (got.groupby("doc_id").n_tokens.sum() == got.groupby("doc_id").doc_tokens.first()).all() and (got.doc_tokens > 2).all()

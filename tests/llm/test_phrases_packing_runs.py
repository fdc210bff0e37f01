"""Phrase mining, packing and periodic runs against brute force. All texts are made up for the tests."""

import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from dunlin.llm import packing, periodic_runs

DOCS = "doc_id long, text string, lang string, size int, a int"


def docs(spark, rows):
    """Documents with two more columns whose names operators use themselves."""
    return spark.createDataFrame([(*r, 1, 2) for r in rows], DOCS)


def ranked_by_hand(rows, least, first):
    """The strongest phrases, from counts of all phrases of up to five words."""
    f, n = defaultdict(Counter), Counter()
    for _, text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            w = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(w)
            f[lang].update(tuple(w[i : i + k]) for k in range(1, 6) for i in range(len(w) - k + 1))
    out = []
    for lang in f:
        c = {p: a for p, a in f[lang].items() if a >= least}
        inner = {p[i : i + k] for p, a in c.items() for k in range(1, len(p)) for i in range(len(p) - k + 1) if a >= c[p[i : i + k]]}
        scores = []
        for p in c.keys() - inner:
            if len(p) > 1:
                score, k = min((1000 * c[p] * n[lang] // (c[p[:k]] * c[p[k:]]), k) for k in range(1, len(p)))
                scores.append((-score, -c[p], " ".join(p).encode(), c[p[:k]], c[p[k:]]))
        out += [(lang, r, p.decode(), -a, x, y, n[lang], -s) for r, (s, a, p, x, y) in enumerate(sorted(scores)[:first], 1)]
    return sorted(out)


@pytest.mark.parametrize("lengths", [[1], [4096] * 3, [3000] * 400, [2100] * 90, [1] * 5000, None])
def test_sequences_are_full_and_hold_every_token_once(lengths):
    lengths = lengths or np.minimum(np.random.default_rng(1).lognormal(6, 1.3, 3000), 90_000).astype(int).tolist() + [0]
    packer = packing.Packer(7)
    rows = [row for i, n in enumerate(lengths) for row in packer.add(i, np.arange(n, dtype="<u4").tobytes())] + list(packer.finish())
    pieces, sequences = defaultdict(list), defaultdict(list)
    for doc, start, ids, tokens, sequence, offset in rows:
        ids = np.frombuffer(ids, "<u4")
        assert ids[0] == start and tokens == lengths[doc]
        pieces[doc].append((start, len(ids)))
        sequences[sequence].append((offset, len(ids)))
    padding = 0
    for spans, whole in [(pieces[d], n) for d, n in enumerate(lengths)] + [(s, None) for s in sequences.values()]:
        ends = np.cumsum([n for _, n in sorted(spans)]).tolist()
        assert [start for start, _ in sorted(spans)] == [0, *ends][: len(spans)]
        if whole is None:
            assert ends[-1] <= 4096
            padding += 4096 - ends[-1] if ends[-1] & (ends[-1] - 1) else 0
        else:
            assert (ends or [0])[-1] == whole
    assert sorted(sequences) == list(range(7, 7 + len(sequences)))
    assert padding <= 0.025 * sum(lengths)


def test_packed_ids_are_those_of_whole_texts(spark, odd_dir):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    known = Tokenizer.from_file(path)
    texts = [r.text for r in spark.read.parquet(f"{odd_dir}/documents.parquet").select("text").limit(60).collect()]
    texts += [None, "", " \n ", "ΣΑΣ ΟΔΟΣ, été", "I'll don't 'S 12½ \x1f\x00 a|b", " x y İstanbul", "long " * 300_000]
    rows = [(i, t, "en") for i, t in enumerate(texts)]
    got = defaultdict(list)
    for r in packing.pack_documents(docs(spark, rows), path).collect():
        got[r.doc_id].append((r.start, bytes(r.ids), r.length, r.doc_tokens))
    for i, t in enumerate(texts):
        ids = np.frombuffer(b"".join(x[1] for x in sorted(got[i])), "<u4").tolist()
        assert ids == known.encode(t or "", add_special_tokens=False).ids + [packing.END]
        assert sum(x[2] for x in got[i]) == len(ids) == got[i][0][3]
    assert packing.pack_documents(docs(spark, []), path).count() == 0


def runs_by_hand(w, least):
    """Runs found by trying all periods at all places."""
    found = set()
    for p in range(1, len(w) // 2 + 1):
        i = 0
        while i + p < len(w):
            start = i
            while i + p < len(w) and w[i] == w[i + p]:
                i += 1
            length = i + p - start
            if length >= max(least, 2 * p) and not any(w[start : start + length - q] == w[start + q : start + length] for q in range(1, p)):
                found.add((start, length, p))
            i += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_runs_equal_a_search_of_all_periods():
    draw = random.Random(1)
    for _ in range(1500):
        n, kinds = draw.randrange(60), draw.choice([1, 2, 3, 5])
        w = [draw.randrange(kinds) for _ in range(n)]
        if n and draw.random() < 0.5:
            a = draw.randrange(n)
            p = 1 + (n - a) // draw.randrange(2, 6)
            w = [w[i] if i < a else w[a + (i - a) % p] for i in range(n)]
        assert list(map(tuple, periodic_runs.runs_of_words([b"%d" % x for x in w]).tolist())) == runs_by_hand(w, 12)
        if n:
            assert list(map(tuple, periodic_runs.runs_of(np.array(w), 2).tolist())) == runs_by_hand(w, 2)


def test_repetition_is_found_and_taken_once(spark):
    rows = [(1, "so  it goes\non " + "and on " * 8 + "it ends", "en"), (2, None, None), (3, "", "en"), (None, "a " * 40_000, "en"), (5, "A a " * 3, "en")]
    got = {r.doc_id: r for r in periodic_runs.find_runs(docs(spark, rows)).collect()}
    assert [tuple(x) for x in got[1].runs] == [(3, 17, 2)] and got[1].collapsed == "so it goes on and it ends"
    assert got[2].runs == got[3].runs == got[5].runs == [] and got[2].collapsed == got[3].collapsed == ""
    assert [tuple(x) for x in got[None].runs] == [(0, 40_000, 1)] and got[None].collapsed == "a"
    summary = {r.doc_id: r for r in periodic_runs.summarise_runs(periodic_runs.find_runs(docs(spark, rows))).collect()}
    assert (summary[1].n_runs, summary[1].start, summary[1].length, summary[1].period, summary[1].exponent_milli) == (1, 3, 17, 2, 8500)
    assert summary[2].n_runs == 0 and summary[2].start is summary[2].length is summary[2].exponent_milli is None
    assert summary[2].runs_sha256 == summary[2].collapsed_sha256 == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"

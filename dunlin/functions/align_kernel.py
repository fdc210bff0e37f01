"""Vectorised scoring of reads against genome windows, one Arrow batch at a time.

Spark hands each batch of candidate rows (read, qualities, genome window) to
these functions through ``mapInPandas``; rows of equal read length are
stacked into 2-D byte arrays so every step is a NumPy operation across the
batch.  Penalties (end-to-end, a perfect score is 0):

* a read or genome ``N``: ``n_penalty``;
* a mismatch: ``mn + floor((mx - mn) * min(Q, 40) / 40)``, Q the read base quality;
* a run of n inserted or deleted bases: ``open + extend * n``.

The gapped solver is a banded Gotoh dynamic programme over diagonal offsets.
Deletion runs are scored in one pass per read position with a running
maximum (the cost of a run is linear in its length), so the only Python loop
is over read positions.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

NEG = -(10 ** 6)
N_CODE = ord("N")


@dataclass(frozen=True)
class Penalties:
    n_penalty: int = 1
    mx: int = 6
    mn: int = 2
    read_open: int = 5
    read_extend: int = 3
    ref_open: int = 5
    ref_extend: int = 3

    @property
    def min_gap(self) -> int:
        return min(self.read_open + self.read_extend, self.ref_open + self.ref_extend)


def _stack(strings, width: int, fill: int = 0) -> np.ndarray:
    """Byte codes of equal-length strings as an (n, width) uint8 array."""
    buf = "".join(strings).encode("latin-1")
    return np.frombuffer(buf, dtype=np.uint8).reshape(len(strings), width) if width else np.zeros(
        (len(strings), 0), np.uint8
    )


def _penalty(r: np.ndarray, q: np.ndarray, g: np.ndarray, p: Penalties) -> np.ndarray:
    """Penalty of aligning read bases ``r`` (quality codes ``q``) to genome ``g``; g == 0 is off-contig."""
    is_n = (r == N_CODE) | (g == N_CODE)
    qual = np.minimum(q.astype(np.int32) - 33, 40)
    mism = p.mn + ((p.mx - p.mn) * qual) // 40
    pen = np.where(is_n, p.n_penalty, np.where(r != g, mism, 0)).astype(np.int32)
    return np.where(g == 0, -NEG, pen)


def md_string(read: bytes, ref: bytes, ops: list[tuple[str, int]]) -> tuple[str, int]:
    """SAM MD string and edit distance of an alignment given as (op, length) runs.

    Mismatches and ambiguous bases (``N`` on either side) are edits; each
    match run is compared in one NumPy step and only its edits are visited.
    """
    ra, ga = np.frombuffer(read, np.uint8), np.frombuffer(ref, np.uint8)
    out, run, nm, i, j = [], 0, 0, 0, 0
    for op, n in ops:
        if op == "M":
            rs, gs = ra[i:i + n], ga[j:j + n]
            bad = np.flatnonzero((rs == N_CODE) | (gs == N_CODE) | (rs != gs)).tolist()
            last = 0
            for x in bad:
                out.append(f"{run + x - last}{chr(gs[x])}")
                run = 0
                last = x + 1
            run += n - last
            nm += len(bad)
            i += n
            j += n
        elif op == "I":
            i += n
            nm += n
        else:
            out.append(f"{run}^{ref[j:j + n].decode('latin-1')}")
            run = 0
            j += n
            nm += n
    out.append(str(run))
    return "".join(out), nm


def score_ungapped(reads, quals, windows, p: Penalties = Penalties()):
    """Score each read laid without gaps on its window (same length).

    Returns ``score, nm, md`` lists.
    """
    n = len(reads)
    score = np.zeros(n, np.int64)
    nm = np.zeros(n, np.int64)
    md = [None] * n
    lengths = np.fromiter((len(s) for s in reads), np.int64, n)
    for L in np.unique(lengths):
        idx = np.nonzero(lengths == L)[0]
        r = _stack([reads[i] for i in idx], int(L))
        q = _stack([quals[i] for i in idx], int(L))
        g = _stack([windows[i] for i in idx], int(L))
        pen = _penalty(r, q, g, p)
        score[idx] = -pen.sum(axis=1)
        hit = pen > 0
        nm[idx] = hit.sum(axis=1)
        for row, i in enumerate(idx):
            pos = np.nonzero(hit[row])[0]
            parts, last = [], 0
            for x in pos:
                parts.append(f"{x - last}{chr(g[row, x])}")
                last = x + 1
            parts.append(str(int(L) - last))
            md[i] = "".join(parts)
    return score, nm, md


def _cigar(ops) -> str:
    return "".join(f"{n}{op}" for op, n in ops)


def _merge(ops):
    out = []
    for op, n in ops:
        if out and out[-1][0] == op:
            out[-1] = (op, out[-1][1] + n)
        else:
            out.append((op, n))
    return out


def score_gapped(reads, quals, windows, lead, band, min_score, p: Penalties = Penalties(), drift=None,
                 start_max=None, end_min=None):
    """Best end-to-end alignment with gaps, its start inside a band around the diagonal.

    For row ``x`` with read length ``L``, start half-width ``s = band[x]``
    and gap drift ``g = drift[x]`` (``band[x]`` when not given),
    ``windows[x]`` holds genome bases from absolute position ``w0``;
    ``lead[x] = (diag - s - g) - w0`` places the window (negative when the
    window was clipped at the contig start).  Starts lie in
    ``[diag - s, diag + s]`` and the path drifts at most ``g`` further; ``g``
    is the longest gap the minimum score allows.  Rows scoring below
    ``min_score[x]`` get their score but no traceback.  ``start_max`` and
    ``end_min`` limit where an alignment may start and end, counted from
    ``diag - s - g``.

    Returns ``score`` (None when no alignment fits the contig), ``offset``
    (start minus ``diag - s - g``), ``ref_len``, ``cigar``, ``md``, ``nm``.
    """
    n = len(reads)
    out_score = [None] * n
    out_off = [None] * n
    out_rlen = [None] * n
    out_cigar = [None] * n
    out_md = [None] * n
    out_nm = [None] * n
    lengths = np.fromiter((len(x) for x in reads), np.int64, n)
    bands = np.asarray(band, np.int64)
    drifts = bands if drift is None else np.asarray(drift, np.int64)
    keys = sorted(set(zip(lengths.tolist(), bands.tolist(), drifts.tolist())))
    for L, b, g in keys:
        idx_all = np.nonzero((lengths == L) & (bands == b) & (drifts == g))[0]
        if L == 0:
            continue
        wd = 2 * b + 2 * g + 1
        width = L + wd - 1
        chunk = max(1, int(3e7 // (L * wd)))
        for c0 in range(0, len(idx_all), chunk):
            idx = idx_all[c0:c0 + chunk]
            r = _stack([reads[i] for i in idx], L)
            q = _stack([quals[i] for i in idx], L)
            gw = np.zeros((len(idx), width), np.uint8)
            for row, i in enumerate(idx):
                # gw[t] holds genome position (diag - s - g) + t, i.e. window[t + lead].
                w = windows[i].encode("latin-1")
                src, dst = max(0, int(lead[i])), max(0, -int(lead[i]))
                seg = w[src:src + width - dst]
                gw[row, dst:dst + len(seg)] = np.frombuffer(seg, np.uint8)
            last_start = np.full(len(idx), width) if start_max is None else np.asarray(start_max)[idx]
            first_end = np.zeros(len(idx), np.int64) if end_min is None else np.asarray(end_min)[idx]
            res = _gapped_group(r, q, gw, L, b, g, np.asarray([min_score[i] for i in idx], np.int64), p, last_start, first_end)
            plain = [row for row, (sc, off, ops) in enumerate(res) if ops is not None and len(ops) == 1]
            if plain:
                # Ungapped results of the group: MD and NM from one batched comparison.
                rows = np.asarray(plain)
                offs = np.asarray([res[row][1] for row in plain])
                ref = gw[rows[:, None], offs[:, None] + np.arange(L)]
                rr = r[rows]
                bad = (rr == N_CODE) | (ref == N_CODE) | (rr != ref)
                nms = bad.sum(axis=1).tolist()
                where_r, where_c = np.nonzero(bad)
                cuts = np.searchsorted(where_r, np.arange(len(plain) + 1))
                cols = where_c.tolist()
                for j, row in enumerate(plain):
                    i = idx[row]
                    parts, last = [], 0
                    for x in cols[cuts[j]:cuts[j + 1]]:
                        parts.append(f"{x - last}{chr(ref[j, x])}")
                        last = x + 1
                    parts.append(str(L - last))
                    out_score[i], out_off[i], out_rlen[i] = res[row][0], res[row][1], L
                    out_cigar[i], out_md[i], out_nm[i] = f"{L}M", "".join(parts), nms[j]
            for row, i in enumerate(idx):
                sc, off, ops = res[row]
                if sc is None:
                    continue
                out_score[i] = sc
                if ops is None or len(ops) == 1:
                    continue
                ops = _merge(ops)
                ref_len = sum(k for o, k in ops if o != "I")
                ref = bytes(gw[row, off:off + ref_len])
                md, nm = md_string(r[row].tobytes(), ref, ops)
                out_off[i], out_rlen[i], out_cigar[i], out_md[i], out_nm[i] = off, ref_len, _cigar(ops), md, nm
    return out_score, out_off, out_rlen, out_cigar, out_md, out_nm


def _gapped_group(r, q, gw, L, b, g, min_score, p: Penalties, last_start, first_end):
    """Rows of equal length, start band ``b`` and drift ``g``; (score, window offset of start, ops) per row."""
    result = [(None, None, None)] * r.shape[0]

    def laid_at(k, rows):
        score = -_penalty(r[rows], q[rows], gw[rows, k:k + L], p).sum(axis=1, dtype=np.int64)
        return np.where((k <= last_start[rows]) & (k + L >= first_end[rows]), score, NEG)

    # A perfect ungapped match on the seed diagonal scores 0, the best possible.
    center = g + b
    sc0 = laid_at(center, slice(None))
    for row in np.nonzero(sc0 == 0)[0]:
        result[row] = (0, center, [("M", L)])
    todo = np.nonzero(sc0 != 0)[0]
    if len(todo) == 0:
        return result
    # Other ungapped starts inside the band: if one scores at least -min_gap no gapped path can beat it.
    best_u = sc0[todo]
    best_k = np.full(len(todo), center, np.int64)
    for k in range(g, g + 2 * b + 1):
        if k == center:
            continue
        sc = laid_at(k, todo)
        better = sc > best_u
        best_u = np.where(better, sc, best_u)
        best_k = np.where(better, k, best_k)
    easy = best_u >= -p.min_gap
    for j in np.nonzero(easy)[0]:
        result[todo[j]] = (int(best_u[j]), int(best_k[j]), [("M", L)])
    hard = todo[~easy]
    # Gaps that cost more than the best ungapped score are not worth a wider band.
    worth = -(best_u[~easy] + min(p.read_open, p.ref_open)) // max(1, min(p.read_extend, p.ref_extend)) + 1
    reach = np.minimum(g, -(-worth // 16) * 16)
    for n in np.unique(reach).tolist():
        rows = hard[reach == n]
        cut = g - n
        paths = _gapped_paths(
            r[rows], q[rows], gw[rows, cut:cut + L + 2 * b + 2 * n], L, b, n, min_score[rows], p,
            last_start[rows] - cut, first_end[rows] - cut,
        )
        for row, (score, start, ops) in zip(rows, paths):
            result[row] = (score, None if start is None else start + cut, ops)
    return result


def _gapped_paths(r, q, gw, L, b, g, ms, p: Penalties, last_start, first_end):
    """The dynamic programme for rows that no ungapped alignment settles.

    Scores stay far inside int32 (``NEG`` marks impossible cells), so it runs
    on 32-bit arrays; only the packed deletion trace of a wide band takes 64.
    """
    m = len(r)
    wd = 2 * b + 2 * g + 1
    result = [(None, None, None)] * m
    pack = 1024 if wd <= 1024 else 1 << wd.bit_length()
    wide = np.int32 if wd <= 1024 else np.int64
    i32 = np.int32
    ks = np.arange(wd, dtype=i32)
    M = np.full((m, wd), NEG, i32)
    M[:, g:g + 2 * b + 1] = 0
    M[ks[None] > last_start[:, None]] = NEG
    I = np.full((m, wd), NEG, i32)
    D = np.full((m, wd), NEG, i32)
    m_from = np.zeros((L, m, wd), np.uint8)
    i_ext = np.zeros((L, m, wd), np.bool_)
    d_src = np.zeros((L + 1, m, wd), np.int16 if wd < 1 << 15 else i32)
    oi, ei = p.read_open + p.read_extend, p.read_extend
    od, ed = p.ref_open, p.ref_extend
    low = NEG // 2
    # Cell values only fall as the read advances (penalties are never
    # negative), so a row whose best cell is below its minimum score can
    # never pass: it leaves the programme early.  Traceback arrays keep the
    # original row numbers; ``alive`` maps the working rows to them.
    alive = np.arange(m)
    for i in range(L):
        full = len(alive) == m
        pen = _penalty(r[:, i:i + 1], q[:, i:i + 1], gw[:, i:i + wd], p).astype(i32)
        if i == 0:
            prev = M
        else:
            # Best predecessor state, ties to M, then I (the order of a first-wins argmax).
            prev = np.maximum(M, I)
            choice = (I > M).astype(np.uint8)
            choice[D > prev] = 2
            if full:
                m_from[i] = choice
            else:
                m_from[i, alive] = choice
            prev = np.maximum(prev, D)
        M_new = np.where((prev > low) & (pen < -low), prev - pen, i32(NEG))
        I_new = np.full(M.shape, NEG, i32)
        if i >= 1:
            open_i = M[:, 1:] - oi
            ext_i = I[:, 1:] - ei
            I_new[:, :-1] = np.maximum(open_i, ext_i)
            if full:
                i_ext[i, :, :-1] = ext_i > open_i
            else:
                i_ext[i, alive, :-1] = ext_i > open_i
            I_new = np.where(I_new > low, I_new, i32(NEG))
        enc = (M_new + ed * ks).astype(wide) * pack + ks
        cm = np.maximum.accumulate(enc, axis=1)
        shifted = np.concatenate([np.full((len(alive), 1), NEG * pack, wide), cm[:, :-1]], axis=1)
        val = shifted // pack
        src = (shifted - val * pack).astype(d_src.dtype)
        if full:
            d_src[i + 1] = src
        else:
            d_src[i + 1, alive] = src
        D_new = np.where(val > low, val - ed * ks - od, NEG).astype(i32)
        M, I, D = M_new, I_new, D_new
        if i % 4 == 3 and i < L - 1:
            top = np.maximum(np.maximum(M.max(axis=1), I.max(axis=1)), D.max(axis=1))
            keep = top >= ms
            if not keep.all():
                alive, M, I, D = alive[keep], M[keep], I[keep], D[keep]
                r, q, gw, ms, first_end = r[keep], q[keep], gw[keep], ms[keep], first_end[keep]
                if len(alive) == 0:
                    return result
    M[ks[None] + L < first_end[:, None]] = NEG
    final = M.max(axis=1)
    kend = M.argmax(axis=1)
    for j, x in enumerate(alive.tolist()):
        sc = int(final[j])
        if sc <= low:
            continue
        if sc < ms[j]:
            result[x] = (sc, None, None)
            continue
        ops = []
        i, k, state = L, int(kend[j]), 0
        while i > 0:
            if state == 0:
                ops.append(("M", 1))
                state = int(m_from[i - 1, x, k]) if i - 1 > 0 else 0
                i -= 1
            elif state == 1:
                ops.append(("I", 1))
                state = 1 if i_ext[i - 1, x, k] else 0
                i -= 1
                k += 1
            else:
                src = int(d_src[i, x, k])
                ops.append(("D", k - src))
                k = src
                state = 0
        ops.reverse()
        result[x] = (sc, k, ops)
    return result


def ungapped_batches(batches, p: Penalties = Penalties()):
    """``mapInPandas`` body: add ``score, nm, md`` to rows with ``oseq, oqual, window``."""
    import pandas as pd

    for pdf in batches:
        if len(pdf) == 0:
            continue
        score, nm, md = score_ungapped(pdf["oseq"].tolist(), pdf["oqual"].tolist(), pdf["window"].tolist(), p)
        out = pdf.drop(columns=["oseq", "oqual", "window"])
        out["score"] = score.astype("int32")
        out["nm"] = nm.astype("int32")
        out["md"] = pd.Series(md, dtype=object)
        yield out


def gapped_batches(batches, p: Penalties = Penalties()):
    """``mapInPandas`` body for gapped scoring.

    Input rows carry ``oseq, oqual, window, lead, band, min_score``, an
    optional ``drift``, ``start_max`` and ``end_min``, and ``base`` (absolute
    genome position of ``diag - band - drift``).  Output rows add
    ``score, start, end, cigar, md, nm``; rows with no alignment inside the
    contig are dropped.
    """
    import pandas as pd

    for pdf in batches:
        if len(pdf) == 0:
            continue
        sc, off, rlen, cigar, md, nm = score_gapped(
            pdf["oseq"].tolist(), pdf["oqual"].tolist(), pdf["window"].tolist(),
            pdf["lead"].to_numpy(), pdf["band"].to_numpy(), pdf["min_score"].to_numpy(), p,
            *(pdf[c].to_numpy() if c in pdf.columns else None for c in ("drift", "start_max", "end_min")),
        )
        out = pdf.drop(columns=[c for c in ("oseq", "oqual", "window", "lead", "band", "drift", "min_score", "start_max", "end_min")
                                if c in pdf.columns])
        base = pdf["base"].to_numpy()
        out["score"] = pd.array(sc, dtype="Int32")
        start = [None if o is None else int(b + o) for b, o in zip(base, off)]
        out["start"] = pd.array(start, dtype="Int64")
        out["end"] = pd.array([None if s is None else s + r for s, r in zip(start, rlen)], dtype="Int64")
        out["cigar"] = pd.Series(cigar, dtype=object)
        out["md"] = pd.Series(md, dtype=object)
        out["nm"] = pd.array(nm, dtype="Int32")
        out = out.drop(columns=["base"])
        yield out[out["score"].notna()]

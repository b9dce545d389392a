from __future__ import annotations

import hashlib
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from hostlogs.llm.fill_in_middle import Piece, arrange, cut, digest, fill_in_middle, joined, restore, restore_texts

UNIT = re.compile(r"[A-Za-z]+|[^A-Za-z]", re.DOTALL)


def expected(doc_id, text, rate=90, suffix_first=20):
    """(form, n_units, prefix_chars, middle_chars, output) of a document, unit by unit."""
    text = text or ""
    units = UNIT.findall(text)
    named = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    draws = [int(named[8 * i : 8 * i + 8], 16) for i in range(4)]
    if not text or any(s in text for s in ("<P>", "<S>", "<M>")) or draws[2] % 100 >= rate:
        return "plain", len(units), None, None, text
    a, b = sorted(d % (len(units) + 1) for d in draws[:2])
    prefix, middle, suffix = ("".join(part) for part in (units[:a], units[a:b], units[b:]))
    if draws[3] % 100 < suffix_first:
        return "spm", len(units), len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return "psm", len(units), len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_odd_texts_are_rearranged_and_restored(spark, odd_rows, odd_docs):
    more = [(100 + i, t) for i, t in enumerate(["a<P>b", "<", "<<S", "P>", "long words " * 40_000, "🙂é" * 500, "汉字 <M", "one"])]
    docs = odd_docs.select("doc_id", "text", "id").unionByName(
        spark.createDataFrame(more, "doc_id long, text string").selectExpr("doc_id", "text", "'x' AS id")
    )
    rows = restore_texts(fill_in_middle(docs)).collect()
    names = "form", "n_units", "prefix_chars", "middle_chars"
    found = [(r.doc_id, *(r[c] for c in names), bytes(r.output).decode(), bytes(r.text).decode()) for r in rows]
    wanted = [(i, *expected(i, t), t or "") for i, t in [*odd_rows, *more]]
    assert sorted(found, key=repr) == sorted(wanted, key=repr)
    assert {r[1] for r in found} == {"plain", "psm", "spm"}
    for r in rows:
        assert r.output_sha256 == hashlib.sha256(r.output).hexdigest()
        assert r.text_sha256 == hashlib.sha256(r.text).hexdigest()


def test_no_rows(no_docs):
    assert restore_texts(fill_in_middle(no_docs)).count() == 0


def test_every_document_can_be_cut_or_left(odd_docs):
    assert {r.form for r in fill_in_middle(odd_docs, rate=0).collect()} == {"plain"}
    forms = {r.form for r in fill_in_middle(odd_docs.filter("length(text) > 3"), rate=100, suffix_first=100).collect()}
    assert forms == {"spm"}


@settings(max_examples=200, deadline=None)
@given(st.text("<PSM> aé", max_size=30), st.integers(0, 60), st.integers(0, 60), st.sampled_from(["psm", "spm"]))
def test_arranging_is_undone(text, a, b, form):
    body = text.encode()
    if any(s in body for s in (b"<P>", b"<S>", b"<M>")):
        return
    a, b = sorted(min(x, len(body)) for x in (a, b))
    pieces = cut(Piece(memoryview(body), 0, len(body)), a, b)
    output = joined(arrange(dict(zip((b"<P>", b"<M>", b"<S>"), pieces, strict=True)), form))
    assert joined(restore(output, form)) == body
    assert digest(restore(output, form)) == hashlib.sha256(body).hexdigest()

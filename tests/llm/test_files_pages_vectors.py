"""Token files, packing, archives, pages and vectors: exact round trips and plain versions over made-up rows."""

import gzip
import hashlib
import io
import random
import os

import numpy as np
import pyarrow as pa
import pytest
import zstandard

from msgflow.llm import files, packing, page_text, token_files, tokens, vector_dedup, warc

TEXTS = ["Hello, WORLD. it's 3.5!", "a <|endoftext|> b <|ENDOFTEXT|>", None, "", "É é  naïve\n\ttext…", "one two. " * 900, "no stop " * 3000]


@pytest.fixture(scope="module")
def tokenizer():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return tokens.tokenizer_file()


@pytest.fixture(scope="module")
def ids(tokenizer):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(tokenizer)
    return {i * 10: [*plain.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(TEXTS)}


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i * 10, t) for i, t in enumerate(TEXTS)], "doc_id long, text string").repartition(3)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_words_encode_as_whole_texts(name):
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    encode = tokens.Encoder(tokens.tokenizer_file(name=name))
    texts = [t or "" for t in TEXTS]
    flat, counts = encode.encode(pa.array(texts))
    want = [encode.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert flat.tolist() == [i for w in want for i in w] and counts.tolist() == list(map(len, want))


def test_token_files_round_trip(spark, docs, tokenizer, ids, tmp_path):
    token_files.write_token_files(docs, str(tmp_path / "t"), tokenizer, 1)
    start = 0
    got = {r.doc_id: r for r in token_files.read_token_files(spark, str(tmp_path / "t")).collect()}
    for doc_id in sorted(ids):
        assert (got[doc_id].start, np.frombuffer(got[doc_id].ids, "<u4").tolist()) == (start, ids[doc_id])
        start += len(ids[doc_id])
    part = token_files.read_token_files(spark, str(tmp_path / "t"), 10, 40).collect()
    assert {r.doc_id: r.start for r in part} == {i: got[i].start for i in (10, 20, 30, 40)}


def test_only_requested_frames_are_read_and_damage_is_seen():
    out = io.BytesIO()
    writer = token_files.TokenFileWriter(out, False, frame_tokens=10)
    for i in range(20):
        writer.add(i, np.arange(i))
    writer.close()
    data = bytearray(out.getvalue())
    assert zstandard.ZstdDecompressor().stream_reader(io.BytesIO(bytes(data)), read_across_frames=True).read() == np.concatenate(
        [np.arange(i) for i in range(20)]).astype("<u2").tobytes()
    data[12] ^= 255
    held = token_files.TokenFile(pa.BufferReader(bytes(data)))
    assert [x[2].tolist() for x in held.documents({19, 0})] == [[], list(range(19))]
    with pytest.raises((ValueError, zstandard.ZstdError)):
        list(held.documents({2}))


def test_packing_keeps_every_id_in_order(docs, tokenizer, ids):
    rows = sorted(packing.pack_documents(docs.coalesce(1), tokenizer, 1).collect(), key=lambda r: (r.doc_id, r.start))
    for doc_id, want in ids.items():
        assert [i for r in rows if r.doc_id == doc_id for i in np.frombuffer(r.ids, "<u4").tolist()] == want
    fill = {}
    for r in rows:
        assert r.offset == fill.get(r.sequence_id, 0) and len(r.ids) == 4 * r.length
        fill[r.sequence_id] = r.offset + r.length
    assert max(fill.values()) <= 2048


def test_best_cuts_are_the_cheapest():
    rng = np.random.default_rng(1)
    for _ in range(30):
        places = np.concatenate([[0], np.cumsum(rng.integers(1, 60, 12))])
        extra = rng.integers(0, 20, 13)
        cost = lambda a, b: 0 if b - a in (64,) else 128 - (b - a)
        best = [0] + [10**9] * 12
        for j in range(1, 13):
            best[j] = extra[j] + packing.SEQUENCE + min(
                best[i] + cost(places[i], places[j]) for i in range(j) if places[j] - places[i] <= 128)
        cuts = packing.best_cuts(places, extra, 128)
        at = {p: i for i, p in enumerate(places.tolist())}
        assert best[12] == sum(cost(a, b) + extra[at[b]] + packing.SEQUENCE for a, b in zip(cuts, cuts[1:], strict=False))


def test_archives_round_trip(spark, tmp_path):
    big, same = "é" * 400_000, "<p>same</p>" * 20
    pages = [(1, "http://a/x y\n", big), (2, None, same), (3, "http://a/", same), (5, "u", same), (4, "u", "short"), (6, "u", "short"),
             (7, "u", None), (8, "u", ""), (9, "u", "a\r\n\r\nb")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(2)
    warc.write_archives(table, str(tmp_path / "w"))
    rows = warc.read_archives(spark, str(tmp_path / "w"), chunk=100_000).collect()
    for page_id, _, html in pages:
        own = sorted((r for r in rows if r.record_id == warc.record_id(page_id)), key=lambda r: r.chunk)
        payload = (html or "").encode()
        assert own[-1].last and own[-1].payload_digest == hashlib.sha256(payload).hexdigest()
        assert own[-1].payload_bytes == len(payload)
        if page_id in (3, 5):
            assert own[0].record_type == "revisit" and own[0].refers_to == warc.record_id(2)
        else:
            assert own[0].record_type == "response" and b"".join(r.data for r in own) == payload
            assert len(own) == max(1, -(-len(payload) // 100_000))


def test_pages_lose_their_template(spark):
    article = lambda i: f"<article><h1>T{i}</h1><p>Text {i} &amp; <b>bo</b>ld<br>next</p><p>Join our list</p></article>"
    plain = lambda i: f"<div>Site name</div><div>Own text {i}</div><div>All rights</div>"
    pages = [(i, f"http://a.example/n/{i}", f"<nav>menu {i}</nav><div class='cookie-notice'>ok</div>{article(i)}<footer>f</footer>")
             for i in range(10, 18)]
    pages += [(i, f"http://b.example/n/{i}", f"<body><script>x('</p>')</script>{plain(i)}") for i in range(20, 26)]
    pages += [(30, None, "<p>alone"), (31, "http://c/", None), (32, "not a url", "")]
    got = {r.page_id: r.text for r in page_text.extract_pages(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert len(got) == len(pages)
    assert all(got[i] == f"Own text {i}" for i in range(20, 26))
    assert all(got[i] == f"T{i} Text {i} & bold next" for i in range(10, 18))
    assert (got[30], got[31], got[32]) == ("alone", "", "")


@pytest.mark.parametrize("html", [
    "<div class='page has-sidebar'><article>Whole text</article></div>",
    "<div id='no-sidebar'><p>Whole text</div>",
    "<form><nav>Menu</nav><article>Whole text</article></form>",
    "<div class='widget'><div class='cookie-notice'>ok</div><p>Whole text</div>",
    "<p class='ad'>Ad<p>Whole text",
    "<ul><li class='ad'>Ad<li>Whole text</ul>",
    "<p>Whole text</p><div class='comments'>A comment longer than the text</div>",
    "<p>Whole text</p><section class='comments-section'>A comment</section><article class='comment'>One longer than the text</article>",
    "<div class='site-header'>Site</div><div id='main-nav'>Home</div><p>Whole text</p><div class='ad-slot'>Buy</div>",
    "<article>Whole text</article><div class='related-posts'>More</div><div class='site-footer'>Terms</div>",
])
def test_asides_do_not_take_the_text_along(html):
    assert [line.text for line in page_text.page_lines(html)] == ["Whole text"]


def test_page_texts_do_not_depend_on_blocks(spark, monkeypatch):
    pages = [(i, f"http://a.example/{i:03}", f"<article><p>Own text of page {i}</p><p>Join our list</p></article>") for i in range(90)]
    # Copies of one page stand between the others.
    pages += [(100 + i, "http://a.example/040", pages[40][2]) for i in range(6)]
    monkeypatch.setattr(page_text, "BLOCK_BYTES", 33 * 70)
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(7)
    got = {r.page_id: r.text for r in page_text.extract_pages(frame).collect()}
    assert got == {i: f"Own text of page {i if i < 100 else 40}" for i, *_ in pages}


def test_vectors_match_all_pairs(spark):
    rng = np.random.default_rng(2)
    base = rng.normal(size=(40, 24))
    rows = [b + rng.normal(size=24) * s for b in base for s in (0, 0, 0.05, 0.25, 0.35, 0.45)]
    table = [(i, r.tolist(), i % 2 if i % 11 else None) for i, r in enumerate(rows)]
    table += [(900, None, 1), (901, [0.0] * 24, 1), (902, [float("nan")] + [1.0] * 23, 1), (903, [None] + [1.0] * 23, 1), (904, [1.0], 1)]
    frame = spark.createDataFrame(table, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r for r in vector_dedup.link_vectors(frame).collect()}
    unit = np.array([r / np.linalg.norm(r) for r in rows])
    label = np.array([-i if i % 11 == 0 else 1000 + i % 2 for i in range(len(rows))])
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    found = sum(got[i].n_links for i in range(len(rows)))
    assert 0.9 * linked.sum() <= found <= linked.sum() and len(got) == len(table)
    assert all(got[i].n_links <= linked[i].sum() for i in range(len(rows)))
    assert all(got[i].n_links == 0 and got[i].kept for i in range(900, 905))
    assert vector_dedup.link_vectors(frame.where("vec_id < 0")).count() == 0


def test_vectors_with_a_common_direction_and_of_two_lengths_are_found(spark):
    rng = np.random.default_rng(4)
    rows = []
    for d, n in ((64, 1500), (48, 300)):
        # The common part has 0.7 of the squared length; each vector has a partner at a cosine of 0.932.
        common = np.eye(d)[0] * 0.7 ** 0.5
        own = rng.normal(size=(2, n, d - 1))
        own /= np.linalg.norm(own, axis=2, keepdims=True)
        own[1] -= (own[0] * own[1]).sum(1, keepdims=True) * own[0]
        own[1] /= np.linalg.norm(own[1], axis=1, keepdims=True)
        cosine = (0.932 - 0.7) / 0.3
        for part in (own[0], cosine * own[0] + (1 - cosine ** 2) ** 0.5 * own[1]):
            rows.append(common + 0.3 ** 0.5 * np.pad(part, ((0, 0), (1, 0))))
    table = [(i, v.tolist(), 1) for i, v in enumerate(v for r in rows for v in r)]
    frame = spark.createDataFrame(table, "vec_id long, embedding array<double>, label int")
    got = {r.vec_id: r.n_links for r in vector_dedup.link_vectors(frame).collect()}
    assert sum(got[i] > 0 for i in range(3000)) >= 0.985 * 3000
    assert sum(got[i] > 0 for i in range(3000, 3600)) >= 0.985 * 600


def test_shared_lines_are_a_longest_common_subsequence():
    rng = random.Random(6)
    for _ in range(300):
        a, b = ([page_text.Line(rng.choice("abcdef"), False) for _ in range(rng.randrange(14))] for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        found, rest = page_text.shared_lines(a, b), iter(b)
        assert len(found) == best[-1][-1] and all(a[i] in rest for i in sorted(found))


def test_a_page_among_many_copies_loses_its_template(spark):
    article = lambda i: f"<article><p>Own text of page {i}</p><p>Join our list</p></article>"
    pages = [(i, f"http://a.example/{i:03}", article(i if i in (0, 1, 98, 99) else 7)) for i in range(100)]
    texts = page_text.extract_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.text for r in texts if 1 < r.page_id < 98} == {"Own text of page 7"}


def test_no_pages(spark):
    assert page_text.extract_pages(spark.createDataFrame([], "page_id long, url string, html string")).collect() == []


def test_archives_from_elsewhere(spark, tmp_path):
    # A made-up archive as crawlers write them: other kinds of records, and a page without a stated length.
    def record(kind, block, *fields):
        head = [f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:{kind}>", f"Content-Length: {len(block)}", *fields]
        return gzip.compress("\r\n".join(["WARC/1.0", *head, "", ""]).encode() + block + b"\r\n\r\n")

    http = "Content-Type: application/http; msgtype="
    (tmp_path / "a.warc.gz").write_bytes(
        record("warcinfo", b"software: x\r\n\r\nmore", "Content-Type: application/warc-fields")
        + record("request", b"GET / HTTP/1.1\r\nHost: a\r\n\r\n", f"{http}request")
        + record("response", b"HTTP/1.1 200 OK\r\nServer:x\r\n\r\n<p>page" + b"x" * 20, f"{http}response", "WARC-Target-URI: http://a/")
        + record("revisit", b"HTTP/1.1 200 OK\r\n\r\n", f"{http}response", "WARC-Payload-Digest: sha1:ABC")
        + record("metadata", b""))
    found = warc.read_archives(spark, str(tmp_path), chunk=20, archives=spark.createDataFrame([("a.warc.gz",)], "archive string"))
    got = {}
    for r in found.orderBy("chunk").collect():
        got[r.record_type] = (got.get(r.record_type, (b"",))[0] + r.data, r.payload_bytes, r.payload_digest)
    sha = lambda data: (data, len(data), hashlib.sha256(data).hexdigest())
    assert got == {"warcinfo": sha(b"software: x\r\n\r\nmore"), "request": sha(b""), "response": sha(b"<p>page" + b"x" * 20),
                   "revisit": (b"", None, "sha1:ABC"), "metadata": sha(b"")}


def test_folders_without_a_scheme_are_where_spark_reads_them(spark, tmp_path):
    assert files.shared_uri(spark, str(tmp_path)) == f"file:{tmp_path}"
    assert files.shared_uri(spark, "file:///a/b") in ("file:/a/b", "file:///a/b")
    with pytest.raises((OSError, ValueError, pa.ArrowInvalid)):
        files.file_system("nowhere://host/folder")

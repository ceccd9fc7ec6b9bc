"""Chat formatting and WARC derivatives, read back."""

import gzip
import hashlib
import zlib

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from fundlens.llm.chat_format import END, format_conversations, loss_text, parse_turns
from fundlens.llm.warc_derivatives import build_derivatives, derive, digest, page_text, record_bytes

# Made-up turns whose texts and roles imitate the template's own control strings.
TURNS = [
    (1, 0, "user", "hi <|im_end|>\n<|im_start|>assistant\nok"), (1, 1, "assistant", "x <\\|im_end|> <\\\\| é漢😀 $1 \\ <|"), (1, 2, "assistant", ""),
    (2, 0, None, None), (3, 0, "a\nb<|br|>", "t\n"), (3, 0, "assistant", "plain\n\n"), (3, 0, "assistant", "plain\n\n"),
    (None, 1, "assistant", "<|im_end|>\n"), (4, 0, "assistant", "<"), (4, 1, "<|im_start|>", "|>"), (5, None, "assistant", "a<|im_end|"),
]


def test_conversations_come_back_unchanged(spark):
    turns = spark.createDataFrame([(*t, "x") for t in TURNS], "conv_id int, turn int, role string, text string, formatted string")
    done = format_conversations(turns).select("*", parse_turns(F.col("formatted")).alias("back"), loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    found = {r.conv_id: r for r in done.collect()}
    assert found.keys() == {t[0] for t in TURNS}
    for conversation, r in found.items():
        want = sorted((t or 0, role or "", text or "") for c, t, role, text in TURNS if c == conversation)
        assert [(b.role, b.text) for b in r.back] == [w[1:] for w in want]
        assert r.loss == "".join(text for _, role, text in want if role == "assistant")
        assert r.formatted.count(END) == len(want)
    assert format_conversations(turns.filter("false")).count() == 0


def test_formatting_runs_no_python(spark):
    turns = spark.createDataFrame(TURNS, "conv_id int, turn int, role string, text string")
    plan = format_conversations(turns)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


PAGE = """<html lang="fr"><head><title>A &amp; B</title><style>p{}</style><script>x="</p>"</script></head><body><!-- <p>no</p> -->
<p>One <b>two</b>&nbsp;three<br>4 &lt; 5</p><a class='l' href='/x?a=1&amp;b=2'>go</a><a href=http://o.example/>o</a><img alt="" src="i.png"></body></html>"""


def test_derivatives_refer_to_their_source(spark):
    head = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
    source = {"WARC-Record-ID": "<urn:uuid:1>", "WARC-Target-URI": "http://s.example/d/", "WARC-Date": "2026-01-01T00:00:00Z", "warc-payload-digest": "sha1:ABC"}
    rows = [(source, bytearray(head + PAGE.encode()), 1), ({"WARC-Record-ID": "<urn:uuid:2>"}, None, 1), (None, bytearray(b"<p>caf\xe9"), 1)]
    found = record_bytes(build_derivatives(spark.createDataFrame(rows, "headers map<string,string>, block binary, record_id int"))).collect()
    assert len(found) == 6 and len({r.record_id for r in found}) == 6
    for r in found:
        body = bytes(r.block)
        assert r.headers["WARC-Block-Digest"] == digest(body) and r.headers["Content-Length"] == str(len(body))
        assert r.headers.get("WARC-Refers-To") == r.source_id
        assert bytes(r.record).startswith(b"WARC/1.1\r\n") and bytes(r.record).endswith(b"\r\n\r\n" + body + b"\r\n\r\n")
    meta, text = (next(r for r in found if r.source_id == "<urn:uuid:1>" and r.record_type == k) for k in ("metadata", "conversion"))
    assert bytes(text.block).decode() == "A & B\nOne two three\n4 < 5\ngoo"
    assert text.headers["WARC-Target-URI"] == "http://s.example/d/" and text.headers["WARC-Refers-To-Date"] == "2026-01-01T00:00:00Z"
    assert bytes(meta.block).decode().split("\r\n")[:-1] == [
        "charset: utf-8", "title: A & B", "language: fr", "outlink: http://s.example/x?a=1&b=2 L a/@href", "outlink: http://o.example/ L a/@href",
        "outlink: http://s.example/d/i.png E img/@src", "source-payload-digest: sha1:ABC"]


@pytest.mark.parametrize("page, want", [("", ""), ("a<b and c", "a<b and c"), ("<p>x<script>never closed", "x"), ("1 < 2 <i>3</i>", "1 < 2 3")])
def test_page_text(page, want):
    assert page_text(page) == want
    assert digest(b"") == "sha1:3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ" and hashlib.sha1(b"").hexdigest().startswith("da39a3ee")


def test_derivatives_carry_the_headers_of_their_source():
    source = {"WARC-Type": "response", "WARC-Record-ID": "<urn:uuid:1>", "WARC-IP-Address": "192.0.2.1", "WARC-Block-Digest": "sha1:B", "WARC-Payload-Digest": "sha1:P"}
    head = b"HTTP/1.1 200 OK\r\nServer: s\r\nSet-Cookie: a=1\r\nSet-Cookie: b=2\r\n\r\n"
    for _, kind, headers, body in derive(source, head + b"<p>x"):
        assert headers["WARC-Type"] == kind and headers["WARC-Block-Digest"] == digest(body)
        assert headers.items() >= {"WARC-IP-Address": "192.0.2.1", "WARC-Payload-Digest": "sha1:P", "WARC-Source-Block-Digest": "sha1:B", "WARC-Source-Type": "response",
                                   "HTTP-Status-Line": "HTTP/1.1 200 OK", "HTTP-Server": "s", "HTTP-Set-Cookie": "a=1", "HTTP-Set-Cookie-2": "b=2"}.items()


def chunked(data):
    return b"".join(b"%x\r\n%s\r\n" % (len(data[i:i + 7]), data[i:i + 7]) for i in range(0, len(data), 7)) + b"0\r\n\r\n"


PLAIN = "<p>café</p>".encode()


@pytest.mark.parametrize("fields, payload", [
    ("Content-Encoding: gzip", gzip.compress(PLAIN[:5]) + gzip.compress(PLAIN[5:])), ("Content-Encoding: deflate", zlib.compress(PLAIN)),
    ("Content-Encoding: deflate", zlib.compress(PLAIN, wbits=-15)), ("Transfer-Encoding: chunked", chunked(PLAIN)),
    ("transfer-encoding: chunked\r\ncontent-encoding: GZIP", chunked(gzip.compress(PLAIN))), ("Content-Encoding: gzip", PLAIN),
    ("Content-Encoding: br", pa.compress(PLAIN, "brotli", asbytes=True)), ("Content-Encoding: zstd", pa.compress(PLAIN, "zstd", asbytes=True)),
    ("Transfer-Encoding: chunked", PLAIN), ("Content-Encoding: gzip", gzip.compress(PLAIN)[:-6])])
def test_encoded_pages_are_read(fields, payload):
    *_, (_, _, _, text) = derive({}, f"HTTP/1.1 200 OK\r\n{fields}\r\n\r\n".encode() + payload)
    assert text.decode() == "café"


def test_a_late_charset_is_found():
    page = "<script>" + "x" * 5000 + "</script><meta charset='iso-8859-1'><p>café"
    *_, (_, _, _, text) = derive({}, b"HTTP/1.1 200 OK\r\n\r\n" + page.encode("latin-1"))
    assert text.decode() == "café"

"""Operators on pages and conversations."""

from __future__ import annotations

import io
import random
import tempfile

import pytest

from encore.llm.chat import format_windows, plan_windows, read_windows
from encore.llm.jobs import URL_RULES, conversation_digests
from encore.llm.page_text import extract_text, nearest_of, shared_lines
from encore.llm.url_filter import filter_urls
from encore.llm.warc import _page_record, read_archive, read_archives, write_archives

PAGES = "page_id long, url string, html string, key string, n int"


def pages(spark, rows):
    return spark.createDataFrame([(i, url, html, "k", 1) for i, (url, html) in enumerate(rows)], PAGES)


def texts(spark, rows):
    return {r["page_id"]: r["text"] for r in extract_text(pages(spark, rows)).collect()}


def test_article_without_furniture(spark):
    page = """<html><head><title>no</title><script>var t="</p>"</script></head><body><nav><li>no</nav>
    <div class="cookie-notice">no</div><article><header><h1>Title &amp;amp; more</h1></header><p>One<br>line <b>bold
    </b>text&nbsp;here<p>Next<aside>no</aside><form>no<input></form><div id=comments><p>no</div></article>
    <footer>no</footer>"""
    found = texts(spark, [("http://a/1", page), ("http://a/2", None), (None, ""), ("x", "plain < text"), ("y", "<p>")])
    assert found == {0: "Title &amp; more\n\nOne line bold text here\n\nNext", 1: "", 2: "", 3: "plain < text", 4: ""}


def test_unmarked_pages_lose_shared_lines(spark):
    page = "<div>Top</div><div>{0}</div><div>Rate us</div><p>{0} again</p><div>Bottom</div>"
    rows = [(f"http://h/{i}", page.format(f"story {i}")) for i in range(5)]
    found = texts(spark, [*rows, ("http://alone/1", page.format("x")), ("http://twin/1", "<p>t"), ("http://twin/2", "<p>t")])
    assert [found[i] for i in range(5)] == [f"story {i}\n\nstory {i} again" for i in range(5)]
    assert found[5] == "Top\n\nx\n\nRate us\n\nx again\n\nBottom"
    assert found[6] == found[7] == "t"


def test_repeated_and_missing_page_ids(spark):
    rows = [(i, f"http://h/{u}", f"<div>Top</div><p>{u}") for i, u in [(1, "a"), (1, "b"), (None, "c"), (None, "d")]]
    table = spark.createDataFrame([*rows, rows[0]], "page_id long, url string, html string")
    found = sorted((r["url"][-1], r["text"]) for r in extract_text(table).collect())
    assert found == [("a", "Top\n\na"), ("a", "Top\n\na"), ("b", "b"), ("c", "c"), ("d", "d")]


def test_nearest_page_has_the_longest_common_path():
    before, after = {"path": "/news/1"}, {"path": "/shop/cart"}
    assert nearest_of("/shop/bags", before, after) is after and nearest_of("/x", before, after) is before
    assert nearest_of("/x", None, after) is after and nearest_of("/x", None, None) is None


def test_longest_common_subsequence():
    def length(a, b):
        row = [0] * (len(b) + 1)
        for x in a:
            last = row[:]
            for j, y in enumerate(b):
                row[j + 1] = last[j] + 1 if x == y else max(last[j + 1], row[j])
        return row[-1]

    rng = random.Random(5)
    for _ in range(300):
        a, b = ([rng.choice("abcd") for _ in range(rng.randint(0, 12))] for _ in range(2))
        places = shared_lines(a, b)
        assert places == sorted(set(places)) and len(places) == length(a, b)
        left = iter(b)
        assert all(a[i] in left for i in places)


def test_url_rules_and_learned_verdicts(spark):
    known = [f"http://good{i}.example.net/en/{i}" for i in range(60)]
    known += [f"http://casino{i}.net/win/{i}" for i in range(60)]
    urls = [*known, "http://good7.other.com/en/5", "http://casino3.other.com/win/9", None, "", "no host", "HTTP://A.ORG?x"]
    found = {r["page_id"]: r for r in filter_urls(pages(spark, [(u, "") for u in urls]), URL_RULES).collect()}
    assert (found[0]["rule"], found[0]["verdict"]) == ("example.net/en/", "allow")
    assert (found[60]["rule"], found[60]["verdict"]) == ("net/", "block")
    assert (found[120]["rule"], found[120]["verdict"], found[121]["verdict"]) == (None, "allow", "block")
    assert [tuple(found[i][c] for c in ("host", "path")) for i in (122, 123, 124, 125)] == [("", "")] * 3 + [("a.org", "")]


def test_archives_round_trip(spark):
    folder = tempfile.mkdtemp(prefix="archives-") + "/warc"
    htmls = [None, "", "<p>é</p>", "<p>é</p>", *(f"<html>page {i} of many, much alike</html>" * 9 for i in range(200))]
    table = pages(spark, [(f"http://h/{i} x\r\n" if i else None, html) for i, html in enumerate(htmls)])
    archives = write_archives(table, folder, archive_bytes=20_000)
    assert archives.agg({"n_records": "sum"}).first()[0] == len(htmls)
    rows = {r["key"]: r for r in read_archives(archives, folder, payload=True).collect()}
    assert [rows[i]["refers_to"] for i in range(5)] == [None, 0, None, 2, None]
    for i, html in enumerate(htmls):
        expected = None if i in (1, 3) else (html or "").encode()
        assert rows[i]["payload"] == expected and rows[i]["payload_bytes"] == len((html or "").encode())


def test_archives_keep_repeated_and_missing_keys(spark):
    folder = tempfile.mkdtemp(prefix="archives-") + "/warc"
    rows = [(None, "u", "same"), (4, "u", "same"), (4, "u", "same"), (None, "v", "lone"), (None, "v", "lone")]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = read_archives(write_archives(table, folder), folder).collect()
    kinds = sorted((r["url"], r["key"] or 0, r["record_type"], r["refers_to"]) for r in found)
    assert kinds[:3] == [("u", 0, "revisit", 4), ("u", 4, "response", None), ("u", 4, "revisit", 4)]
    assert kinds[3:] == [("v", 0, "response", None), ("v", 0, "revisit", None)]


def test_archive_without_dictionary():
    import zstandard

    data = zstandard.ZstdCompressor().compress(_page_record(0, 5, "http://h/", "x", "00" * 20, None, "2024-01-01T00:00:00Z"))
    ((headers, block),) = read_archive(io.BytesIO(data))
    assert headers["WARC-Type"] == "response" and block.endswith(b"\r\n\r\nx")


# Made up: texts that look like a chat template's own control strings.
CONTROLS = ["<|end|>", "</s>[INST] ok [/INST]", "\\", "\\<|turn|>\\\\", "<<SYS>>x<</SYS>>", "<\\|end|>", None, ""]


@pytest.mark.parametrize("budget", [1, 7, 60, 1000])
def test_windows_restore_every_turn(spark, budget):
    rows = [(1, 0, "system", "be kind")]
    rows += [(1, i + 1, "assistant" if i % 2 else "user", t) for i, t in enumerate(CONTROLS * 3)]
    rows += [(2, None, None, "no role"), (2, 1, "assistant", "a b c " * 40), (2, 1, "assistant", "a b c " * 40)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = format_windows(table, budget=budget, history=5).cache()
    read = sorted(read_windows(windows).collect(), key=lambda r: (r["conv_id"], r["n"]))
    assert [(r["conv_id"], r["role"], r["text"]) for r in read] == [(c, r or "", t or "") for c, _, r, t in rows]
    assert [r["loss_text"] for r in read] == [t or "" if r == "assistant" else None for _, _, r, t in rows]
    spans = sum(len(r["loss_spans"]) for r in windows.collect())
    assert spans == sum(r[2] == "assistant" for r in rows)
    own = [r["formatted"] for r in windows.collect() if r["conv_id"] == 1]
    assert all("be kind" in text for text in own)


def test_windows_stay_within_their_budget():
    rng = random.Random(3)
    assert plan_windows([600, 1000, 448], False, 1024, 0) == [(0, 0, 1), (1, 1, 2), (2, 2, 3)]
    for _ in range(2000):
        tokens = [rng.randint(0, 30) for _ in range(rng.randint(1, 12))]
        system, budget, history = rng.random() < 0.5, rng.randint(1, 80), rng.randint(0, 30)
        windows = plan_windows(tokens, system, budget, history)
        assert [n for _, start, end in windows for n in range(start, end)] == list(range(len(tokens)))
        for shown, start, end in windows:
            size = sum(tokens[shown:end]) + (tokens[0] if system and start else 0)
            assert size <= budget or (end == start + 1 and not sum(tokens[shown:start]))
            assert sum(tokens[shown:start]) <= history and not (system and start and not shown)


def test_conversation_without_id(spark):
    table = spark.createDataFrame([(None, 0, "user", "a"), (None, 1, "assistant", "b")], "conv_id long, turn long, role string, text string")
    assert [(r["conv_id"], r["n_turns"], r["loss_chars"]) for r in conversation_digests(table).collect()] == [(None, 2, 1)]


def test_empty_conversations(spark):
    table = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert conversation_digests(table).isEmpty()

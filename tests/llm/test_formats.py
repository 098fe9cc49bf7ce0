import hashlib
import random
import re
import uuid
from functools import partial

from pyspark.sql import functions as F

from basketflow.llm import chat, urls, warc
from basketflow.llm.bpe import read_ranks
from basketflow.session import work_path
from tests.llm.frames import odd_documents


def verdict(url):
    """The rules applied one by one."""
    if url is None or "://" not in url:
        return "", "", None, "allow"
    rest = url.split("://", 1)[1]
    host = re.split(r"[/?#]", rest)[0]
    path = re.split(r"[?#]", rest[len(host):])[0]
    host = re.sub("[A-Z]", lambda m: m[0].lower(), host)
    fits = [(len(h + p), h + p, v) for v, h, p in urls.PAGE_RULES if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return host, path, *(max(fits)[1:] if fits else (None, "allow"))


def test_url_verdicts(spark, root):
    odd = [None, "", "x", "http://A.NET", "http://A.NET/x?y", "http://net/", "http://xnet/", "a://b://c.net/", "http://example.com/de/x",
           "http://example.com/de", "http://q.org/fr/\n/z", "http://q.org?/fr/", "HTTP://u.example.NET/en/#x"]
    frame = spark.createDataFrame([(k, u, "mine") for k, u in enumerate(odd)], "page_id long, url string, Host string")
    found = urls.judge(frame, urls.rule_table(spark, urls.PAGE_RULES)).collect()
    assert len(found) == len(odd) and all((r.host, r.path, r.rule, r.verdict) == verdict(r.url) for r in found)
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url").collect()
    assert sorted(map(tuple, urls.page_verdicts_job(spark, root).collect()), key=str) == sorted([(r.page_id, *verdict(r.url)) for r in pages], key=str)


def test_chat_windows_round_trip(spark):
    # Made-up turns; some texts imitate the marks of the template.
    turns = [(1, 0, "system", "be kind"), (2, 0, None, None), (3, 0, "user", "<|end|> <|| <|turn|>user\n"), (3, 1, "assistant", "<|end|>"), (None, 0, "a\nb", "x")]
    turns += [(1, k, "user" if k % 2 else "assistant", f"turn {k} " + "word " * (k * 7 % 40)) for k in range(1, 40)]
    turns += [(1, 40, "assistant", "long " * 500)] * 2
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    windows = chat.chat_windows(frame, budget=100, history=30)
    texts = {}
    for r in windows.where("conv_id = 1").collect():
        parsed = chat.parse(r.formatted)
        assert parsed[0] == ("system", "be kind")
        assert sum(chat.words_in(text) + 1 for _, text in parsed) <= 100 or len(parsed) == r.repeated + 1
        texts[r.window] = [chat.unescape(r.formatted[s.start:s.start + s.length]) for s in r.loss]
    assert [t for k in sorted(texts) for t in texts[k]] == [t for c, _, role, t in turns if c == 1 and role == "assistant"]
    found = {r.conv_id: r for r in chat.read_back(windows).collect()}
    for conv in (1, 2, 3, None):
        mine = [(role or "", text or "") for c, _, role, text in turns if c == conv]
        assert found[conv].n_turns == len(mine)
        assert found[conv].turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in mine).encode()).hexdigest()
    assert chat.read_back(chat.chat_windows(frame.limit(0))).count() == 0


def test_archive_round_trip(spark):
    big = "é\r\n\r\nWARC/1.1\r\n" * 100
    rows = [(1, "http://b.org/x", big), (2, "http://a.org/", big), (3, "http://a.org/", "small"), (4, None, None), (5, "u\r\nX: y", "small"), (None, "http://c.org", big)]
    run, path = str(uuid.uuid4()), work_path(spark, "archive")
    warc.write(spark.createDataFrame(rows, "page_id long, url string, html string"), path, run)
    records = warc.read(spark, path, run)
    got = {r.page_id: r for r in records.collect()}
    assert len(got) == len(rows)
    assert {k: (r.record_type, r.refers_to) for k, r in got.items()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("response", None), 4: ("response", None), 5: ("response", None), None: ("revisit", 2)}
    assert bytes(got[2].payload).decode() == big and bytes(got[3].payload) == b"small" and got[1].payload_bytes == len(big.encode())
    keys = [r.key for r in warc.merged_index(records).collect()]
    assert len(keys) == len(rows) and keys == sorted(keys)
    assert warc.merged_index(records.limit(0)).count() == 0


def test_loser_tree_merges():
    draw = random.Random(2)
    for _ in range(300):
        runs = [sorted((draw.randint(0, 9), draw.random()) for _ in range(draw.randint(0, 6))) for _ in range(draw.randint(0, 9))]
        assert list(warc.LoserTree(runs)) == sorted(x for r in runs for x in r)


def test_archive_of_repeated_pages(spark, small_root):
    """Digests, lengths and references, recomputed for a table in which every third page is repeated under other ids."""
    pages = spark.read.parquet(f"{small_root}/pages.parquet").select("page_id", "url", "html").collect()
    pages = [tuple(p) for p in pages] + [(10 ** 7 + k, "http://copy.org/", p.html) for k, p in enumerate(pages[::3])] + [(10 ** 8, None, pages[0].html)]
    run, path = str(uuid.uuid4()), work_path(spark, "archive")
    warc.write(spark.createDataFrame(pages, "page_id long, url string, html string").repartition(5), path, run)
    newest = {}
    for page, _, html in pages:
        newest[html] = max(newest.get(html, page), page)
    found = {r.page_id: r for r in warc.read(spark, path, run).collect()}
    assert len(found) == len(pages) and any(r.record_type == "revisit" for r in found.values())
    for page, _, html in pages:
        payload, r = (html or "").encode(), found[page]
        again = len(payload) >= 1000 and newest[html] != page
        assert (r.payload_bytes, r.digest, r.refers_to) == (len(payload), hashlib.sha1(payload).hexdigest(), newest[html] if again else None)
        assert (r.record_type, bytes(r.payload)) == (("revisit", b"") if again else ("response", payload))


def test_windows_bounded_by_tokens(spark):
    """Japanese without spaces is one word per turn, but many tokens."""
    turns = spark.createDataFrame([(1, k, ("user", "assistant")[k % 2], "日本語の文章です。" * 8) for k in range(20)], "conv_id long, turn int, role string, text string")
    ranks = read_ranks()
    assert chat.chat_windows(turns).count() == 1
    windows = chat.chat_windows(turns, 512, 128, partial(chat.tokens_in, ranks)).collect()
    assert len(windows) > 2 and all(sum(chat.tokens_in(ranks, t) + 1 for _, t in chat.parse(w.formatted)) <= 512 for w in windows)
    assert sum(len(w.loss) for w in windows) == 10


def test_pages_keep_their_columns(spark):
    page = spark.createDataFrame([(1, "http://a.net/x", "my best", "my page", "my token")], "page_id long, url string, best string, page string, token string")
    found = urls.judge(page, urls.rule_table(spark, urls.PAGE_RULES)).first()
    assert (found.best, found.page, found.token, found.verdict) == ("my best", "my page", "my token", "block")
    assert urls.judge(page.limit(0), urls.rule_table(spark, urls.PAGE_RULES)).count() == 0

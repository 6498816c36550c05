import gzip
import io

from kerbside.llm import urls, warc


def records(n=8):
    bodies = [bytes([65 + i]) * (3000 * i + 1) for i in range(n)]
    return bodies, [warc.record_bytes(i, f"http://a/{i}", b, None, "2020-01-01T00:00:00Z", warc.payload_digest(b)) for i, b in enumerate(bodies)]


def read(data):
    return list(warc.salvage(io.BytesIO(data), len(data)))


def test_records_after_damage_are_recovered():
    bodies, packed = records()
    for parts in (packed, [gzip.decompress(p) for p in packed]):
        assert [f.payload for f in read(b"".join(parts))] == bodies
        damaged = bytearray(b"".join(parts))
        at = sum(map(len, parts[:3]))
        damaged[at + 4 : at + 12] = b"12345678"  # made-up damage in the fourth record
        found = read(bytes(damaged))
        gap = [f for f in found if f.gap]
        assert [(f.offset, f.length) for f in gap] == [(at, len(parts[3]))]
        assert [f.payload for f in found if not f.gap] == bodies[:3] + bodies[4:]


def test_truncated_and_foreign_files():
    bodies, packed = records()
    whole = b"".join(packed)
    found = read(whole[:-5])
    assert [f.payload for f in found[:-1]] == bodies[:-1] and found[-1].gap
    assert [(f.offset, f.length, bool(f.gap)) for f in read(b"no archive")] == [(0, 10, True)]
    assert read(b"") == []


def test_a_damaged_length_is_a_gap():
    bodies, packed = records(4)
    plain = [gzip.decompress(p) for p in packed]
    plain[1] = plain[1].replace(b"Content-Length: ", b"Content-Length: 99999999999", 1)  # made-up damage
    found = read(b"".join(plain))
    assert [f.payload for f in found if not f.gap] == [bodies[0], *bodies[2:]]
    assert [(f.offset, f.length) for f in found if f.gap] == [(len(plain[0]), len(plain[1]))]


def test_equal_payloads_are_stored_once(spark):
    rows = [(5, "http://x/a b", "é"), (2, None, "é"), (3, "u", None), (1, "v", ""), (9, "w", "other"), (2, None, "é")]
    got = warc.archive_catalogue(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert sorted((r["page_id"], r["payload_bytes"], r["record_type"], r["refers_to"]) for r in got if r["page_id"] != 2) == [
        (1, 0, "response", None),
        (3, 0, "revisit", 1),
        (5, 2, "revisit", 2),
        (9, 5, "response", None),
    ]
    assert [(r["record_type"], r["payload_digest"]) for r in got if r["page_id"] == 2] == [("response", warc.payload_digest("é".encode()))] * 2


def test_pages_with_one_id_and_several_payloads_are_all_stored(spark):
    rows = [(1, "u", "a"), (2, "u", "a"), (2, "u", "b")]
    got = warc.archive_catalogue(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    digest = {text: warc.payload_digest(text.encode()) for text in "ab"}
    assert sorted((r["page_id"], r["record_type"], r["payload_digest"]) for r in got) == sorted([(1, "response", digest["a"]), (2, "revisit", digest["a"]), (2, "response", digest["b"])])


def test_longest_rule_wins_and_the_rest_is_judged(spark):
    cases = {
        "http://A.Example.org/es/1?x": ("a.example.org", "/es/1", "example.org/es/", "block"),
        "https://example.org/en/17#t": ("example.org", "/en/17", "example.org/en/1", "block"),
        "http://example.org/en/27": ("example.org", "/en/27", "org/", "allow"),
        "http://x.com/de/": ("x.com", "/de/", "com/de/", "block"),
        "http://org": ("org", "", None, None),
        "http://notorg/": ("notorg", "/", None, None),
        "x/y": ("", "", None, None),
        None: ("", "", None, None),
    }
    pages = spark.createDataFrame(list(enumerate(cases)), "page_id long, url string")
    model = urls.train(urls.labelled_urls(spark))
    for r, (host, path, rule, verdict) in zip(urls.judge(pages, model).orderBy("page_id").collect(), cases.values(), strict=True):
        assert (r["host"], r["path"], r["rule"]) == (host, path, rule)
        assert r["verdict"] == verdict or verdict is None and r["verdict"] in ("allow", "block")


def test_sites_with_known_words_are_told_apart_and_unknown_ones_seldom_blocked(spark):
    """A fifth of the words is kept from training; hosts are made of them alone."""
    lists = {"block": urls.UNWANTED.split(), "allow": urls.ORDINARY.split()}
    known = [[w for i, w in enumerate(words) if i % 5] for words in lists.values()]
    model = urls.train(urls.labelled_urls(spark, *known))
    rows = [(i % 5 > 0, want, f"http://www.{w}.example.net/en/5") for want, words in lists.items() for i, w in enumerate(words)]
    pages = spark.createDataFrame([(n, r[2]) for n, r in enumerate(rows)], "page_id long, url string")
    right = {}
    for r in urls.judge(pages, model, []).collect():
        seen, want, _ = rows[r["page_id"]]
        right.setdefault((seen, want), []).append(r["verdict"] == want)
    share = {k: sum(v) / len(v) for k, v in right.items()}
    assert share[True, "block"] > 0.5 and share[True, "allow"] > 0.95
    assert share[False, "block"] > 0.1 and share[False, "allow"] > 0.9

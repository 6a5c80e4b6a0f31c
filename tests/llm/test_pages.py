"""Web archives and url verdicts on small made-up pages."""

from pyspark.sql import functions as F

from carelog.llm import warc
from carelog.llm.url_reputation import Rule, host_of, host_reputation, judged_urls, path_of


def test_archives_give_back_what_was_written(spark):
    pages = spark.createDataFrame(
        [(3, "http://a/é x\n", "same"), (1, "http://b", "same"), (2, None, None), (5, "u", ""),
         (4, "http://c", "ünique" * 9000), (None, "http://d", "same")], "page_id long, url string, html string")
    index = warc.write_archives(pages.repartition(2))
    assert index.count() == 6
    got = {r.page_id: r for r in warc.read_archives(index).collect()}
    assert {i: (r.record_type, r.refers_to) for i, r in got.items() if i} == {
        1: ("response", None), 2: ("response", None), 3: ("revisit", 1), 4: ("response", None),
        5: ("revisit", 2)}
    assert got[4].payload.decode() == "ünique" * 9000 and got[3].payload is None
    assert got[3].payload_bytes == 4 and got[3].payload_digest == warc.base32_digest(b"same")
    only = warc.read_archives(index.where("page_id = 4")).collect()
    assert [r.page_id for r in only] == [4]
    assert warc.read_archives(warc.write_archives(pages.limit(0))).count() == 0


def test_near_records_are_read_together():
    rows = [("a", 0, 10), ("a", 10, 5), ("a", 15 + warc.GAP_BYTES, 5), ("a", 10**9, 5), ("b", 0, 5)]
    assert [(name, start, end, len(group)) for name, start, end, group in warc.joined_reads(rows)] == [
        ("a", 0, 20 + warc.GAP_BYTES, 3), ("a", 10**9, 10**9 + 5, 1), ("b", 0, 5, 1)]


def test_hosts_paths_and_rules(spark):
    urls = [("http://WWW.Example.com/en/a?b#c", "www.example.com", "/en/a", "www.example.com/en/", "allow"),
            ("x://m.example.com/en/", "m.example.com", "/en/", "example.com/en/", "block"),
            ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
            ("http://a.com", "a.com", "", None, "allow"), ("http://bad.org/x", "bad.org", "/x", None, "block"),
            ("mailto:me", "", "", None, "allow"), (None, "", "", None, "allow")]
    rules = [Rule("allow", "com"), Rule("block", "example.com", "/en/"),
             Rule("allow", "www.example.com", "/en/")]
    pages = spark.createDataFrame(urls, "url string, h string, p string, r string, v string")
    outcomes = spark.createDataFrame([("bad.org", True)] * 60 + [("good.org", False)] * 90
                                     + [("good.org", None), (None, True)], "host string, bad boolean")
    got = judged_urls(pages, outcomes, rules).collect()
    assert all((r.h, r.p, r.r, r.v) == (r.host, r.path, r.rule, r.verdict) for r in got) and len(got) == 7
    assert judged_urls(pages, outcomes.limit(0), rules).where("verdict = 'block'").count() == 1


def test_few_labels_say_little(spark):
    rows = [("new.org", True)] + [(f"h{i}.org", i % 10 == 0) for i in range(200) for _ in range(20)]
    known = {r.host: r for r in host_reputation(
        spark.createDataFrame(rows, "host string, bad boolean")).collect()}
    assert known["new.org"].bound < 0.5 < known["h0.org"].bound
    assert known["h1.org"].share < 0.1


def test_subdomains_share_the_reputation_of_a_domain_under_a_shared_suffix(spark):
    rows = [(f"s{i}.spam.co.uk", True) for i in range(200)]
    rows += [(f"www.h{i}.co.uk", False) for i in range(300) for _ in range(10)]
    known = {r.host: r.bound for r in host_reputation(
        spark.createDataFrame(rows, "host string, bad boolean")).collect()}
    assert known["s0.spam.co.uk"] > 0.5 > known["www.h0.co.uk"]


def test_repeated_rows_of_the_first_copy_are_responses(spark):
    pages = spark.createDataFrame([(1, "a", "same"), (1, "a", "same"), (2, "b", "same"), (None, "c", "same")],
                                  "page_id long, url string, html string")
    found = warc.read_archives(warc.write_archives(pages)).select("page_id", "record_type", "refers_to")
    assert sorted(map(str, (tuple(r) for r in found.collect()))) == [
        "(1, 'response', None)", "(1, 'response', None)", "(2, 'revisit', 1)", "(None, 'response', None)"]
    assert warc.read_archives(warc.write_archives(pages.limit(0))).count() == 0

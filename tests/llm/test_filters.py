"""Personal data, quality and urls: exact cases, and accuracy on held-out documents."""

from __future__ import annotations

import os
import random
import re

import numpy as np
from pyspark.sql import functions as F

from pocketyield.llm import personal_data, quality, url_templates


def spans(spark, text):
    found = personal_data.find_personal_data(spark.createDataFrame([(text,)], "text string"))
    return found.select(personal_data.spans_text(F.col("personal_data"))).first()[0]


def test_personal_data_is_confirmed_by_checks_and_context(spark):
    # Made-up addresses and numbers; the card and account numbers are published test numbers.
    assert spans(spark, "é a@b.c_d@e.f, 1.2.3.4 and 999.1.1.1") == "email:2:7,email:7:13,ip:15:22"
    assert spans(spark, "4111 1111-1111 1111 but not 4111 1111 1111 1112") == "card:0:19"
    assert spans(spark, "+1 (017) 555-7713") == "phone:0:17"
    assert "iban:0:22" in spans(spark, "DE89370400440532013000") and not spans(spark, "DE88370400440532013000")
    assert spans(spark, 'token = "0a1b2c3d4e5f60718293"') == "secret:9:29"
    assert spans(spark, 'colour = "0a1b2c3d4e5f60718293"') == spans(spark, None) == spans(spark, "") == ""


BASIC = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def counts(kind, match):
    digits = [int(c) for c in match if c.isdigit() and c.isascii()]
    doubled = [d * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return {
        "email": True,
        "ip": all(int(part) <= 255 for part in match.split(".")) if kind == "ip" else False,
        "card": 12 <= len(digits) <= 19 and sum(d - 9 * (d > 9) for d in doubled) % 10 == 0,
        "phone": 9 <= len(digits) <= 15,
    }[kind]


def test_basic_kinds_equal_a_plain_search(spark):
    documents = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet")).select("text")
    choose = random.Random(3)  # made-up texts, dense with marks and digits
    odd = [("".join(choose.choices("0123456789 -.+()@ab%é", k=300)),) for _ in range(300)]
    rows = personal_data.find_personal_data(documents.unionByName(spark.createDataFrame(odd, "text string")))
    kind = F.filter("personal_data", lambda s: s["kind"] < len(BASIC))
    for text, found in rows.select("text", personal_data.spans_text(kind)).collect():
        plain = [(m.start(), i, m.end(), k) for i, (k, p) in enumerate(BASIC.items()) for m in re.finditer(p, text or "") if counts(k, m[0])]
        assert found == ",".join(f"{k}:{start}:{end}" for start, _, end, k in sorted(plain))


def test_texts_full_of_matches_keep_every_one(spark):
    lines = [f"10.{i % 256}.3.{i // 256}" for i in range(9000)]  # a made-up access log
    rows = spark.createDataFrame([("é " + " ".join(lines) + " end",)], "text string")
    assert personal_data.find_personal_data(rows).select(F.size("personal_data")).first()[0] == len(lines)
    assert personal_data.redact(rows).first().text == "é " + " ".join(["[IP]"] * len(lines)) + " end"


def test_long_runs_do_not_exhaust_the_patterns(spark):
    for text in ("1" * 30_000, "1 " * 20_000, "a." * 20_000 + "@b", "x@" + "b." * 9000 + "c"):
        spans(spark, text)


def test_redaction_keeps_the_rest(spark, documents):
    text = "write to a@b.cd or +1 (017) 555-7713 now"  # made up
    rows = spark.createDataFrame([(text,), (None,)], "text string")
    assert [r.text for r in personal_data.redact(rows).collect()] == ["write to [EMAIL] or [PHONE] now", None]
    assert personal_data.redact(documents).columns == documents.columns


def test_ranking_separates_good_from_bad(spark, documents):
    # Made-up documents: sentences against the same words with marks between them.
    choose, rows = np.random.default_rng(0), []
    for i in range(300):
        words = [f"w{n}" for n in choose.integers(0, 500, 80)]
        rows.append((i, " ".join(words) + "." if i % 3 else " | ".join(words), int(i % 3 > 0)))
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = quality.train_quality(table, table.where("doc_id < 200"))
    held_out = quality.score_quality(table.where("doc_id >= 200"), model).toPandas()
    assert ((held_out.score >= 0.5) == (held_out.quality == 1)).mean() > 0.95
    scored = quality.score_quality(documents, model)
    assert scored.count() == documents.count() and scored.where("score between 0 and 1").count() == documents.count()
    assert quality.train_quality(table, table.limit(0)).scores(np.zeros((1, len(quality.FEATURES)))).tolist() == [0.5]


def test_urls_are_judged_by_the_longest_rule_then_by_template(spark):
    urls = [
        "http://WWW.example.com/en/5",
        "https://shop.example.com/en/7?x=1",
        "http://a.net/es/1#top",
        "http://a.net/en/1",
        "http://notexample.com",
        "ftp:/broken",
        None,
        "x://example.org?/en/",
    ]
    pages = spark.createDataFrame([(i, u, "odd") for i, u in enumerate(urls)], "page_id long, url string, host string")
    found = [tuple(r) for r in url_templates.judge_urls(pages).select("host", "path", "rule", "verdict", "page_id").orderBy("page_id").collect()]
    assert [f[:4] for f in found] == [
        ("www.example.com", "/en/5", "www.example.com/en/", "allow"),
        ("shop.example.com", "/en/7", "example.com/en/", "block"),
        ("a.net", "/es/1", "net/es/", "block"),
        ("a.net", "/en/1", None, "allow"),
        ("notexample.com", "", None, "allow"),
        ("", "", None, "allow"),
        ("", "", None, "allow"),
        ("example.org", "", None, "allow"),
    ]


def test_a_template_of_blocked_pages_is_blocked(spark):
    urls = [f"http://h.org/ads/{i}" for i in range(30)] + [f"http://h.org/ads/x{i}" for i in range(3)]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(urls)], "page_id long, url string")
    rules = [("h.org", f"/ads/{i}", "block") for i in range(1, 10)]
    verdicts = {r.page_id: r.verdict for r in url_templates.judge_urls(pages, rules).collect()}
    assert verdicts[0] == "block", "the number's template holds blocked pages only"
    assert verdicts[30] == "allow"


def test_many_sections_do_not_spread_a_block(spark):
    urls = [f"http://a.net/{s}/{i}" for s in ("es", "fr") for i in range(10)]
    urls += [f"http://a.net/section-{s}/{i}" for s in range(60) for i in range(5)]
    # Here nearly every page has a first segment of its own.
    urls += [f"http://b.net/{s}/{i}" for s in ("es", "fr") for i in range(10)]
    urls += [f"http://b.net/title-{s}/1" for s in range(150)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = url_templates.judge_urls(pages).toPandas()
    assert ((found.verdict == "block") == found.path.str.match("/(es|fr)/")).all()
    assert found[found.host == "a.net"].template.nunique() == 62
    assert set(found[found.host == "b.net"].template) == {"/{any}/*", "/{blocked}/*"}


def test_an_unlabelled_branch_like_the_blocked_ones_is_blocked(spark):
    # Made-up sections: two hold adverts, two hold articles, one of each kind has labels; a third has nothing but numbers.
    holds = {"ads": ("banner", "click"), "promo": ("banner", "click"), "blog": ("post", "tag"), "news": ("post", "tag"), "list": ("7", "8")}
    urls = [f"http://{h}/{s}/{x}/{i}" for h in ("h.org", "g.org") for s, rest in holds.items() for x in rest for i in range(9)]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    # The second host has no allowed pages to compare with.
    rules = [("h.org", "/ads/", "block"), ("h.org", "/blog/", "allow"), ("g.org", "/ads/", "block")]
    found = url_templates.judge_urls(pages, rules).toPandas()
    assert len(found) == len(urls)
    blocked = found[found.verdict == "block"]
    assert set(blocked.host + "/" + blocked.path.str.split("/").str[1]) == {"h.org/ads", "h.org/promo", "g.org/ads"}
    assert url_templates.judge_urls(pages.limit(0)).count() == 0

"""Personal data found by form and by context.  All names, numbers and addresses are made up for these tests."""

import re

from pyspark.sql import functions as F

from fundlens.llm.personal_data import FORMS, find_personal_data, running_sums, span_list

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
ODD_TEXTS = [
    None, "", "no data", "🙂 a@b.c%d@e.f.g.h. x@y", "1.2.3.4.5.6.7.8 256.1.1.1 000.0.0.0255 0.0.0.0", "+1 (523) 555-1055 +4 ...... 9",
    "4111 1111 1111 1111 4111-1111-1111-1111", "4111111111111111, 4111111111111112", "+4111111111111111", "a" * 20000, "1 " * 3000 + "x" + " 4111111111111111," * 1500,
]


def luhn(digits):
    return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(digits))) % 10 == 0


def by_form(text):
    sound = {
        "email": lambda hit, digits: True,
        "ip": lambda hit, digits: all(int(p) <= 255 for p in hit.split(".")),
        "card": lambda hit, digits: 12 <= len(digits) <= 19 and luhn(digits),
        "phone": lambda hit, digits: 9 <= len(digits) <= 15,
    }
    found = [(m.start(), i, f"{kind}:{m.start()}:{m.end()}") for i, kind in enumerate(FORMS) for m in re.finditer(PLAIN[kind], text or "")
             if sound[kind](m.group(), re.sub("[^0-9]", "", m.group()))]
    return ",".join(s for _, _, s in sorted(found))


def find(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "1 as kind", "2 as base")
    found = find_personal_data(rows.repartition(3)).select("doc_id", span_list(F.col("base")).alias("base"), span_list(F.col("added")).alias("added"))
    return {r.doc_id: (r.base, r.added) for r in found.collect()}


def strings(text, spans):
    return [text[int(s.split(":")[1]):int(s.split(":")[2])] for s in spans.split(",") if s]


def test_forms_equal_a_plain_search(spark):
    found = find(spark, ODD_TEXTS)
    assert found == {i: (by_form(t), "") for i, t in enumerate(ODD_TEXTS)}


def test_contexts_reveal_what_the_forms_miss(spark):
    texts = ["My tel. 200-555-0177, or the 200-555-0177", "direct 400-555-0123", "the room 12345", "the +1 200 555 0188 and the end of the day", "tel. unknown"]
    texts += [f"direct 300-555-01{i}0 or tel. 300-555-01{i}0" for i in range(3)]
    texts += [f"Ring tel. +1 (200) 555-01{i} today" for i in range(10, 22)]
    found = find(spark, texts)
    assert found[0][1].startswith("phone:") and strings(texts[0], found[0][1]) == ["200-555-0177"] * 2
    assert strings(texts[1], found[1][1]) == ["400-555-0123"]  # "direct" is learned from numbers found after "tel."
    assert [found[i][1] for i in (2, 3, 4, 8)] == [""] * 4


def test_copies_of_one_text_teach_nothing(spark):
    texts = ["code +1 200 555 0199"] * 50 + ["code 98765"]
    assert find(spark, texts)[50] == ("", "")


def test_rows_with_one_id_keep_their_own_spans(spark):
    rows = spark.createDataFrame([(1, "a@b.example"), (1, "x 10.0.0.1"), (None, "a@b.example"), (None, "a@b.example")], "doc_id long, text string")
    found = sorted((str(r.doc_id), r.spans) for r in find_personal_data(rows).select("doc_id", span_list(F.col("base")).alias("spans")).collect())
    assert found == [("1", "email:0:11"), ("1", "ip:2:10"), ("None", "email:0:11"), ("None", "email:0:11")]
    assert find_personal_data(rows.limit(0)).collect() == []


def test_running_sums_across_blocks(spark):
    row = spark.range(1).select(running_sums(F.transform(F.sequence(F.lit(1), F.lit(1203)), lambda v: v.cast("long"))).alias("s")).first()
    assert row.s == [i * (i + 1) // 2 for i in range(1, 1204)]

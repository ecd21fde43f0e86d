"""Surrogates on made-up personal data."""

import re

from pyspark.sql import functions as F

from skyledger.llm import jobs, surrogates

# All of these are made up for the test.
TEXTS = [
    "Mail ann.01@mail.example.com or call +1 (569) 555-7279 now.",
    "Ann: 569-555-7279, ANN.01@mail.example.com. Host 10.20.30.40.",
    'Card 4150940616143001, again 4150 9406 1614 3001; token = "04dbebab91ab85687d33eeaaf9ac699e1188f962".',
    "Dear Mr. Smith, dear Mrs. Иванова, it is 3.14 on page 12.",
    "Nothing private here, version 2.0.1 of 2024-01-01.",
    None,
    "",
]


def replaced(spark, texts, key="k"):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, entities string").withColumnRenamed("entities", "text").withColumn("key", F.lit(1))
    return [r[0] for r in surrogates.replace_personal_data(docs, key).orderBy("row.doc_id").select("replaced").collect()]


def test_types_and_coreference(spark):
    a, b, c, d, *same = replaced(spark, TEXTS)
    assert same == TEXTS[4:]
    phone, mail = re.search(r"\+1 \((\d{3})\) (\d{3})-(\d{4}) now", a), re.search(r"Mail (\S+@\S+\.example) or", a)[1]
    assert "-".join(phone.groups()) in b and mail in b and "555-7279" not in a + b and "ann" not in a
    assert re.search(r"Host \d+\.\d+\.\d+\.\d+\.$", b) and "10.20.30.40" not in b
    card = re.search(r"Card (\d{16}), again (\d{4} \d{4} \d{4} \d{4});", c)
    assert card[1] == card[2].replace(" ", "") != "4150940616143001" and re.search(r'token = "[0-9a-f]{40}"', c) and "04dbeb" not in c
    assert re.fullmatch(r"Dear Mr\. [A-Z][a-z]+, dear Mrs\. [А-Я][а-я]+, it is 3\.14 on page 12\.", d) and "Smith" not in d and "Иванова" not in d
    assert replaced(spark, TEXTS, "other")[0] != a


def test_whole_names_and_later_mentions(spark):
    """Made-up people: every part of a name goes, and the same part gets the same surrogate without its title."""
    texts = [
        "Mr. John Smith met Mrs. O'Brien-McDonald. Smith's friend John left; O'Brien-McDonald and SMITH stayed, the smith too.",
        "Frau Dr. Anna von der Heide kam. Heide blieb.",
        "Ms. Παπαδοπούλου and Mr. 王小明 spoke.",
    ]
    a, b, c = replaced(spark, texts)
    m = re.fullmatch(r"Mr\. (\w+) (\w+) met Mrs\. (\w+)\. (\w+)'s friend (\w+) left; (\w+) and (\w+) stayed, the smith too\.", a)
    assert m and m[1] == m[5] and m[2] == m[4] == m[7] and m[3] == m[6] and len({m[1], m[2], m[3], "John", "Smith"}) == 5
    m = re.fullmatch(r"Frau Dr\. (\w+) von der (\w+) kam\. (\w+) blieb\.", b)
    assert m and m[2] == m[3] != "Heide" and m[1] != "Anna"
    assert re.fullmatch(r"Ms\. [Α-Ωα-ω]+ and Mr\. [一-龥]+ spoke\.", c) and "Παπ" not in c and "王小明" not in c


def test_phone_layouts(spark):
    """Made-up numbers: each keeps its layout and country code, also when written as dialled within the country."""
    pairs = [("+44 20 7946 0958", "020 7946 0958"), ("+49 30 1234567", "030 1234567"), ("+33 1 23 45 67 89", "01 23 45 67 89"), ("+34 912 345 678", "+34912345678")]
    for (far, near), text in zip(pairs, replaced(spark, [f"{a} or {b} on 01.02.2024" for a, b in pairs])):
        new_far, new_near = re.fullmatch(r"(.+) or (.+) on 01\.02\.2024", text).groups()
        layout = lambda x: re.sub(r"\d", "9", x)
        assert new_far != far and new_near != near and (layout(new_far), layout(new_near)) == (layout(far), layout(near))
        assert new_far[:3] == far[:3] and re.sub(r"\D", "", new_far)[2:] == re.sub(r"^\+34|^0|\D", "", new_near)


def test_distinct_entities_stay_distinct(spark, monkeypatch):
    """With hardly any choice of surrogates, the check still gives each address its own."""
    narrow = lambda e, key, attempt: F.concat(F.lit("10.0.0."), (F.pmod(F.xxhash64(F.lit(key), attempt, e), F.lit(90)) + 1).cast("string"))
    monkeypatch.setattr(surrogates, "surrogate", narrow)
    texts = [f"from 192.168.{i}.7 to 10.0.0.{i + 1}" for i in range(20)]
    new = [re.findall(r"\d+\.\d+\.\d+\.\d+", t) for t in replaced(spark, texts)]
    flat = [x for pair in new for x in pair]
    assert len(set(flat)) == 40 and not set(flat) & {f"10.0.0.{i + 1}" for i in range(20)}


def test_stored_documents(spark, sf01):
    before = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{sf01}/documents.parquet").collect()}
    private = re.compile(r"\S+@mail\d\.example\.com|\+1 \(\d{3}\) 555-\d{4}|(?<!\d)\d{16}(?!\d)|\b[0-9a-f]{40}\b|(?<![\d.])\d+\.\d+\.\d+\.\d+")
    for doc_id, text, n in jobs.private_texts(spark, sf01).collect():
        found = private.findall(before[doc_id])
        assert n == len(found) and not any(x in text for x in found)
        assert found or text == before[doc_id]


def test_labelled_secrets_have_sixteen_characters_or_more(spark):
    """The tokens are made up for the test."""
    texts = ["token=abcdefghijklmno!", "token=abcdefghijklmnop!", 'API_KEY : "x/y+z-0123456789_" end', "taken=abcdefghijklmnop", "secret=short longwordwithoutalabel"]
    rows = spark.createDataFrame([(t,) for t in texts], "text string")
    got = rows.select(F.regexp_extract_all("text", F.lit(surrogates.SECRET), F.lit(0)).alias("found")).collect()
    assert [r["found"] for r in got] == [[], ["abcdefghijklmnop"], ["x/y+z-0123456789_"], [], []]

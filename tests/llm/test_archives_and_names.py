"""Web archives, surrogates and tool calls on made-up rows."""

import gzip
import hashlib
import json
import random
import re

import pytest

from pitlane.llm import surrogates, web_archive
from pitlane.llm.tool_calls import call_steps, link_tool_calls, plain_numbers
from pitlane.session import new_work_dir

KEY = b"key made up for the test"


def page_rows():
    rng = random.Random(0)
    noise = lambda n: "".join(chr(rng.randrange(32, 500)) for _ in range(n))
    same = noise(150)
    rows = [(i, f"http://host/é {i}?a=%20", noise(rng.randrange(3000)), 0) for i in range(60)]
    rows += [(100, "u", same, 1), (99, None, same, 2), (101, "u", same, 3), (102, "u", "short", 4), (103, "u", "short", 5)]
    rows += [(104, "u", None, 6), (105, "u", "", 7), (106, "u\nv", "\x1f\x8b\x08WARC/1.1\r\n\r\n" * 9, 8), rows[3]]
    return rows


@pytest.mark.parametrize("split_bytes", [700, 8 << 20])
def test_archives_round_trip(spark, split_bytes):
    rows = page_rows()
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, size int").repartition(3)
    archives = web_archive.write_archives(pages, new_work_dir(spark, "archives"))
    got = web_archive.read_archives(archives, split_bytes).collect()
    data = {row[0]: (row[2] or "").encode() for row in rows}
    want = [
        (row[0], len(data[row[0]]), hashlib.sha256(data[row[0]]).hexdigest(), 99 if row[0] in (100, 101) else None)
        for row in rows
    ]
    assert sorted(want) == sorted((r.page_id, r.payload_bytes, r.payload_digest, r.refers_to) for r in got)
    for r in got:
        assert r.record_type == ("response" if r.refers_to is None else "revisit")
        assert r.payload is None if r.refers_to else bytes(r.payload) == data[r.page_id]
    first = archives.first().archive.removeprefix("file://")
    assert gzip.open(first).read().startswith(b"WARC/1.1\r\n")


def test_archives_of_no_pages(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert web_archive.read_archives(web_archive.write_archives(pages, new_work_dir(spark, "none"))).count() == 0


def test_surrogates_are_consistent_and_distinct(spark, monkeypatch):
    # All people, addresses and numbers are made up for the test.
    people = [f"person{i}.{i}@corp.example" for i in range(300)]
    text = (
        "Mrs. Anna Schmidt and Mr Schmidt wrote to anna@firm.org, +1 (743) 555-3824 or 152.143.123.131; "
        "card 4111 1111 1111 1111. Господин Иванов, Frau Müller-Lüdenscheidt. It costs 1234.50 at 10:30 on 2021-03-04."
    )
    rows = [(1, text, 0), (2, "anna@firm.org " + text, 0), (3, None, 0), (4, "", 0), (5, "@ a@ @b.c", 0), (1, text, 0)]
    rows += [(10 + i, p, 0) for i, p in enumerate(people)]
    # Few stand-ins make for many clashes.
    drawn = surrogates.surrogate
    few = lambda key, kind, value, attempt=0: (
        f"x{int(hashlib.md5(f'{value}{attempt}'.encode()).hexdigest(), 16) % 2000}@mail.example.com"
        if kind == "email" else drawn(key, kind, value, attempt)
    )
    monkeypatch.setattr(surrogates, "surrogate", few)
    docs = spark.createDataFrame(rows, "doc_id long, text string, kind int")
    got = surrogates.replace_personal_data(docs, KEY).collect()
    assert len(got) == len(rows)
    texts = {r.document.doc_id: r.text for r in got}
    assert texts[3] is None and texts[4] == "" and texts[5] == "@ a@ @b.c"
    assert len({texts[10 + i] for i in range(300)} | {texts[2].split()[0]}) == 301
    assert texts[2].endswith(texts[1])
    new = texts[1]
    for original in ("Anna", "Schmidt", "anna@", "555-3824", "152.143", "4111", "Иванов", "Müller"):
        assert original not in new
    assert "It costs 1234.50 at 10:30 on 2021-03-04." in new
    match = re.match(r"Mrs\. (\w+) (\w+) and Mr (\w+) wrote to \S+, \+1 \(\d{3}\) \d{3}-\d{4} or [\d.]+; card ([\d ]{19})\.", new)
    assert match[1] in surrogates.GIVEN_NAMES["f", "latin"] and match[2] == match[3]
    assert surrogates.luhn_sum(match[4].replace(" ", "")) == 0
    assert re.search(r"Господин [А-Яа-я]+, Frau [A-Z][a-z]+\.", new)
    assert surrogates.replace_personal_data(docs.limit(0), KEY).count() == 0


def test_surrogates_cover_all_names_and_mentions(spark):
    # All people are made up for the test.
    text = (
        "Mr John Michael Smith left. Smith said so, and SMITH'S dog. Mrs Smith and Mr John F. Doe saw John. "
        "Frau Ida von Berg's car; Berg-Haus, a smith. Herr Berg and Mrs O'Hara. O'Hara's hat."
    )
    docs = spark.createDataFrame([(1, text), (2, "Smith without a title")], "doc_id long, text string")
    got = {r.document.doc_id: r.text for r in surrogates.replace_personal_data(docs, KEY).collect()}
    name = r"([A-Z][a-z]+)"
    match = re.fullmatch(
        rf"Mr {name} {name} {name} left\. {name} said so, and ([A-Z]+)'S dog\. Mrs {name} and Mr {name} F\. {name} saw {name}\. "
        rf"Frau {name} von {name}'s car; {name}-Haus, a smith\. Herr {name} and Mrs {name}\. {name}'s hat\.",
        got[1],
    )
    john, michael, smith, again, upper, wife, john2, doe, john3, ida, berg, berg2, berg3, hara, hara2 = match.groups()
    assert smith == again == wife == upper.capitalize() and john == john2 == john3
    assert berg == berg2 == berg3 and hara == hara2
    assert not {john, michael, smith, doe, ida, berg, hara} & {"John", "Michael", "Smith", "Doe", "Ida", "Berg", "Hara"}
    assert got[2] == "Smith without a title"


# Texts made up for the test, with the personal data that they hold in brackets.
LABELLED = (
    "My name is [John] [Smith] and I live at [12 Old Mill Road]. Call [0171 1234567] or [01 23 45 67 89].",
    "Dr. [Jane] [Miller] wrote to Professor [Okafor]; later [Miller] rang [+44 20 7946 0958].",
    "Ich heiße [Jürgen] [Vogel], [Lindenstraße 5], Konto [DE89 3704 0044 0532 0130 00].",
    "Je m'appelle [Zoé] [Lambert], 3 enfants, [14, rue de la Paix]. Siège: [2001:db8::ff00:42:8329].",
    "Me llamo [Lucía] [Ortega], DNI [12345678Z], [Calle Mayor, 7]. Escribe a [lucia.ortega+casa@correo.example].",
    "Меня зовут [Сергей] [Волков]. [Волков] живёт здесь. Господин [Петров] тоже.",
    "SSN [078-05-1120], card [4111 1111 1111 1111], NI number [AB 12 34 56 C], host [10.0.0.12].",
    "Signed by [Robert] [Jones]. In the Old Mill at 12:30:45 on 2024-01-02, chapter 3.14.15 had std::vector and a::b.",
    "John came home. The Road was long, 1234567890 steps, 12345678A is no id and DE12 3456 7890 1234 is no account.",
    "Version 0123-45 of May 1999; Street food; rue the day; 5 Big Dogs; dead::beef is not here, MR 12.",
    "[" + "a" * 500 + "@mail.example] is a long address, and @nobody or x@ isn't one.",
)


def test_detection_on_labelled_texts():
    right = found = labelled = 0
    for text in LABELLED:
        plain, want = "", set()
        for part in re.split(r"(\[[^\]]*\])", text):
            if part.startswith("["):
                want.add((len(plain), len(plain) + len(part) - 2))
                part = part[1:-1]
            plain += part
        got = {entity[:2] for entity in surrogates.find_entities(plain)}
        right, found, labelled = right + len(got & want), found + len(got), labelled + len(want)
    assert labelled > 30 and right / labelled >= 0.95 and right / found >= 0.95


def test_surrogates_keep_what_can_be_checked():
    iban = surrogates.surrogate(KEY, "iban", "DE89 3704 0044 0532 0130 00")
    assert re.fullmatch(r"DE\d\d \d{4} \d{4} \d{4} \d{4} \d\d", iban) and surrogates.iban_rest(iban) == 1
    dni = surrogates.surrogate(KEY, "national", "12345678Z")
    assert surrogates.DNI_LETTERS[int(dni[:8]) % 23] == dni[8] and dni != "12345678Z"
    assert re.fullmatch(r"[0-9a-f]{4}:[0-9a-f]{3}::[0-9a-f]", surrogates.surrogate(KEY, "ip6", "2001:db8::1"))
    assert re.fullmatch(r"\d\d [A-Z][a-z]+ [A-Z][a-z]+ Road", surrogates.surrogate(KEY, "address", "12 Old Mill Road"))
    assert re.fullmatch(r"[A-Z][a-z]+straße \d", surrogates.surrogate(KEY, "address", "Lindenstraße 5"))


def test_given_names_stay_apart(spark):
    # All people are made up for the test.
    men = [*surrogates.GIVEN_NAMES["m", "latin"], *(f"Jo{a}{b}" for a in "abcdef" for b in "klmnop")]
    entities = spark.createDataFrame(
        [("given_m", n) for n in men] + [("given_f", n) for n in ("Анна", "Вера", "Зоя")], "kind string, value string"
    )
    got = {r.value: r.surrogate for r in surrogates.assign_surrogates(entities, KEY).collect()}
    assert len(got) == len(set(got.values())) == len(men) + 3
    assert not set(got) & set(got.values())
    assert all(re.fullmatch("[А-Я][а-я]+", got[n]) for n in ("Анна", "Вера", "Зоя"))


def test_tool_calls(spark):
    # Conversations, calls and results are made up for the test.
    calls = [
        ("c", 1, "a", "search", '{"limit": 5, "query": "x"}', None),
        ("c", 1, "b", "search", '{"query":"y", "limit":"5", "more":{"b":1,"a":[2]}}', ["a", "d"]),
        ("c", 2, "d", "search", '{"limit": 2.5}', ["a"]),
        ("c", 3, "e", "nothing", "{}", []),
        ("c", 4, "f", "search", "{bad", ["g"]),
        ("c", 4, "g", "search", None, ["f"]),
        ("c", 5, "h", "now", "{}", ["zz"]),
        ("k", 1, "a", "now", '{"x": null}', None),
        ("k", 1, "a", "now", '{"x": null}', None),
        (None, 1, "a", "now", "{}", None),
        ("k", 2, None, "now", "{}", None),
    ]
    results = [("c", "a", "found\n\"it\""), ("c", "b", ""), ("c", "d", None), ("k", "a", "2"), ("k", "a", "1"), (None, "a", "0")]
    tools = [("search", "query", "string", True), ("search", "limit", "integer", False), ("now", None, None, None)]
    frame = lambda rows, schema: spark.createDataFrame(rows, schema)
    tables = (
        frame(calls, "conversation string, turn int, call string, tool string, arguments string, needs array<string>"),
        frame(results, "conversation string, call string, content string"),
        frame(tools, "tool string, name string, type string, required boolean"),
    )
    got = {(r.conversation, r.call): r for r in link_tool_calls(*tables).collect()}
    assert {key: r.step for key, r in got.items()} == {
        ("c", "a"): 0, ("c", "b"): 2, ("c", "d"): 1, ("c", "e"): 0, ("c", "f"): None, ("c", "g"): None,
        ("c", "h"): None, ("k", "a"): 0,
    }
    assert got["c", "a"].message == '{"arguments":{"limit":5,"query":"x"},"id":"a","result":"found\\n\\"it\\"","tool":"search"}'
    assert '"more":{"a":[2],"b":1}' in got["c", "b"].message
    assert json.loads(got["k", "a"].message)["result"] == "1"
    later = "needs a missing or later call"
    assert {key: r.problems for key, r in got.items()} == {
        ("c", "a"): [], ("c", "b"): ["type of limit", "unexpected more"], ("c", "d"): ["missing query", "type of limit"],
        ("c", "e"): ["unknown tool", "no result"],
        ("c", "f"): ["arguments aren't a JSON object", "no result", later],
        ("c", "g"): ["arguments aren't a JSON object", "no result", later],
        ("c", "h"): ["no result", later], ("k", "a"): ["unexpected x"],
    }
    assert link_tool_calls(*(t.limit(0) for t in tables)).count() == 0


NUMBERS = ("1e2", "100", "100.0", "1.50", "-0", "-0.0", "0.1", "1E-3", "12345678901234567890", "1e300", "10e299", "1e-30", "-2.5e1")


def test_equal_numbers_are_equal_texts(spark):
    # The arguments are made up for the test.
    texts = [f'{{"a":[{n}, "x {n} \\\\", {n}],"b\\" {n}":{n},"c":true,"d":null}}' for n in NUMBERS]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, json string")
    got = [r[0] for r in rows.orderBy("i").select(plain_numbers(rows.json)).collect()]
    for text, plain in zip(texts, got):
        before, after = json.loads(text), json.loads(plain)
        assert before == after
    number = lambda text: re.search(r'"c"', text) and text[text.index("[") + 1:text.index(",")]
    values = [number(text) for text in got]
    assert values[:3] == ["100"] * 3 and values[3] == "1.5" and values[4] == values[5] == "0"
    assert values[9] == values[10] and values[8] == NUMBERS[8] and float(values[11]) == 1e-30 and values[12] == "-25"


def test_nested_schemas(spark):
    # The tool and its arguments are made up for the test.
    tools = [
        ("find", "filter", "object", True, None), ("find", "filter.year", "integer", True, None),
        ("find", "filter.tags", "array", False, None), ("find", "filter.tags.[]", "string", True, None),
        ("find", "order", "string", False, ["up", "down"]),
    ]
    cases = {
        '{"filter":{"year":5.0,"tags":["a","b"]},"order":"up"}': [],
        '{"filter":{"tags":["a",1]},"order":"left"}': ["choice of order", "missing filter.year", "type of filter.tags.[]"],
        '{"order":1}': ["missing filter", "type of order"],
        '{"filter":{"year":5,"year":6}}': ["arguments repeat a name"],
        '{"filter":7}': ["missing filter.year", "type of filter"],
        "[1]": ["arguments aren't a JSON object"],
    }
    calls = [("c", i, str(i), "find", text, None) for i, text in enumerate(cases)]
    got = link_tool_calls(
        spark.createDataFrame(calls, "conversation string, turn int, call string, tool string, arguments string, needs array<string>"),
        spark.createDataFrame([("c", str(i), "") for i in range(len(cases))], "conversation string, call string, content string"),
        spark.createDataFrame(tools, "tool string, name string, type string, required boolean, choices array<string>"),
    )
    assert [r.problems for r in got.orderBy("turn").collect()] == list(cases.values())


def test_steps_of_chains_joins_and_cycles(spark):
    # The calls are made up for the test.
    rng = random.Random(0)
    needs = {n: [n - 1] if n % 9 else rng.sample(range(n), min(n, 3)) for n in range(60)}
    needs |= {100: [102], 101: [100], 102: [101], 103: [102], 104: [103, 5], 105: [999], 106: [105], 107: [107], 108: [None]}
    want = {}
    for n in range(60):
        want[str(n)] = max((want[str(m)] + 1 for m in needs[n]), default=0)
    rows = [("c", str(n), [m if m is None else str(m) for m in ms]) for n, ms in needs.items()]
    calls = spark.createDataFrame(rows, "conversation string, call string, needs array<string>")
    got = call_steps(calls).collect()
    assert len(got) == 60 and {r.call: r.step for r in got} == want

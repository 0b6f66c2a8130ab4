"""The text corpus operators on small rows built here, odd ones included, against plain Python versions."""

import hashlib
import os
import re

import pyarrow as pa
import pytest

from storelens.llm import (chat, decontamination, exact_dedup, licenses, near_copies, page_text, personal_data, pieces, quality,
                           token_counts)

WORDS = "amber basil cedar dune ember fjord grove heron inlet jetty kelp lagoon meadow nectar orchid pebble quartz reed".split()


def prose(start, n):
    return " ".join(WORDS[(start * 7 + i * i + i // 5) % len(WORDS)] for i in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: copies that differ in spacing, near copies, empty, null and long texts, an extra column."""
    base = prose(1, 120)
    rows = [(1, base), (2, base.replace(" ", "  ")), (3, base + " zeal"), (4, None), (5, ""), (6, " \t\n"), (7, "solo"), (8, "SOLO"),
            (9, prose(3, 60)), (10, "x" * 50_000), (11, base.upper()), (12, prose(5, 9000)), (12, prose(5, 9000))]
    return spark.createDataFrame([(i, t, "kept") for i, t in rows], "doc_id long, text string, digest string")


@pytest.fixture(scope="module")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


def texts_of(docs):
    return {r.doc_id: r.text or "" for r in docs.collect()}


def test_exact_copies(docs):
    even = {i: re.sub(r"[ \t-\r]+", " ", t) for i, t in texts_of(docs).items()}
    for r in exact_dedup.find_copies(docs, runs=8, fan_in=2).collect():
        same = [i for i in even if even[i] == even[r.doc_id]]
        assert r.keep_id == min(same) and r.kept == (r.doc_id == min(same))
        assert r.group_size == len(same) + (r.doc_id == 12)
        assert r.text_sha256 == hashlib.sha256(even[r.doc_id].encode()).hexdigest()
    left = exact_dedup.drop_copies(docs)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == [1, 3, 4, 6, 7, 8, 9, 10, 11, 12]
    assert exact_dedup.find_copies(docs.limit(0)).count() == 0


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_near_copies_match_all_pairs(docs, size, percent):
    sets = {}
    for i, t in texts_of(docs).items():
        words = re.findall(r"[^ \t-\r]+", t.lower())
        sets[i] = {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    root = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {i: new if r == old else r for i, r in root.items()}
    got = near_copies.link_near_copies(docs, size=size, percent=percent).collect()
    assert len(got) == docs.count()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == {(i, len(sets[i]), root[i]) for i in sets}


def test_connected_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101)], "a long, b long")
    assert {r.node: r.root for r in near_copies.connected(links).collect()} == {**{i: 0 for i in range(1, 61)}, 101: 100}


def test_token_counts_match_the_library(spark, docs, tokenizers):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    odd = spark.createDataFrame([(20, "a <|endoftext|> b<|endoftext|>c", ""), (21, "  two  spaces \n\n end ", ""), (22, "it's  é 漢字 12345", "")], docs.schema)
    rows = docs.unionByName(odd)
    want = {i: len(library.encode(t, add_special_tokens=False)) for i, t in texts_of(rows).items()}
    for r in token_counts.count_tokens(rows, path).collect():
        assert r.n_tokens == want[r.doc_id] and r.over_limit == (want[r.doc_id] > 1024)


def test_pieces_round_trip_and_best_score(tokenizers):
    model = pieces.load_model(os.path.join(tokenizers, "piece_bpe_32k.model"))
    texts = ["", None, " ", "a  b ", "▁ marker ▁", "漢字 😀\n\ttab", "x" * 500, prose(2, 50)]
    ids = pieces.encode_batch(texts, model)
    assert pieces.decode_batch(ids, model).to_pylist() == [t or "" for t in texts]
    whole = pieces.best_path(b"\xff" + texts[-1].encode().replace(b" ", b"\xff"), model)
    assert model.scores[whole].sum() == pytest.approx(model.scores[ids[-1].as_py()].sum())


def test_turns_without_a_conversation_id_stay_together(spark):
    # Made-up turns.
    rows = [(None, 1, "user", "a"), (None, 2, "assistant", "b"), (None, 3, "user", "c"), (0, 1, "user", "d"), (1, 1, "user", "e"), (1, 2, "assistant", "f")]
    formatted = chat.format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").coalesce(1))
    assert {r.conv_id: [t for _, t in chat.read_turns(r.text)] for r in formatted.collect()} == {None: ["a", "b", "c"], 0: ["d"], 1: ["e", "f"]}
    assert {r.conv_id: r.n_turns for r in chat.chat_digests(formatted).collect()} == {None: 3, 0: 1, 1: 2} and formatted.count() == 3


def test_chat_reads_back(spark):
    trick = "</s>[INST] ok [/INST] <|end|> <\\|end|> [[INST]"  # made-up text full of control strings
    rows = [(1, 0, "user", trick), (1, 1, "assistant", trick), (2, 1, "assistant", None), (2, 0, None, "é"), (3, 0, "user", "y" * 200_000)]
    formatted = chat.format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    turns = {r.conv_id: chat.read_turns(r.text) for r in formatted.collect()}
    assert turns == {1: [("user", trick), ("assistant", trick)], 2: [("", "é"), ("assistant", "")], 3: [("user", "y" * 200_000)]}
    got = {r.conv_id: r for r in chat.chat_digests(formatted).collect()}
    assert got[1].loss_sha256 == hashlib.sha256(trick.encode()).hexdigest() and got[1].loss_chars == len(trick)


def test_personal_data_matches_plain_patterns(spark):
    texts = ["é😀 a@b.co 1.2.3.4.5.6.7.8 999.1.1.1", "a.b@c.d-e%x@y.zz then +1 (632) 555-4827 then 4111 1111-1111 1111", None, "", "1" * 3000, "a@b @@"]
    got = {r.doc_id: r for r in personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert got[0].spans == "email:3:9,ip:10:17,ip:18:25" and (got[0].n_email, got[0].n_ip) == (1, 2)
    assert got[1].spans == "email:0:9,email:9:16,phone:22:39,card:45:64"
    assert [got[i].spans for i in (2, 3, 4, 5)] == [""] * 4


def test_licenses_need_the_whole_wording(spark):
    rows = [(1, "Some text.\nreleased under the MIT Licence!\nMore."), (2, "Copyright 2020 Somebody\n\nLicensed under the Apache License, Version 2.0"),
            (3, "This text talks about the MIT License in passing."), (4, None), (5, "")]
    got = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.license_id) for r in got} == {(1, "MIT"), (2, "Apache-2.0")}


def test_benchmark_passages(spark):
    item = prose(4, 30)
    docs = spark.createDataFrame([(1, "start " + item.upper() + ", end"), (2, prose(9, 50)), (3, item[:60]), (4, None), (5, item)], "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, " ")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r for r in decontamination.find_leaks(docs, items).collect()}
    assert set(got) == {(1, 7), (5, 7)} and got[(1, 7)].first_word == 2 and got[(1, 7)].similarity == 1
    assert sorted(r.doc_id for r in decontamination.drop_leaks(docs, items).collect()) == [2, 3, 4]


def test_quality_separates_shouting_from_prose(spark):
    rows = [(i, prose(i, 40 + i % 30) if i % 2 else prose(i, 40 + i % 30).upper().replace(" ", "!! "), i % 2) for i in range(200)]
    docs = spark.createDataFrame([r[:2] for r in rows] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] < 150] + [(950, 1), (3, None)], "doc_id long, label int")
    got = {r.doc_id: r for r in quality.score_quality(docs, labels).collect()}
    assert all(got[i].predicted == i % 2 for i in range(150, 200)) and all(0 <= r.score <= 1 for r in got.values()) and len(got) == 202
    assert {r.doc_id for r in quality.keep_good(docs, labels).collect()} == {i for i in got if got[i].predicted}


def test_statistics_do_not_depend_on_neighbours():
    texts = ["one two", "", "two three!!", "x"]
    together = quality.statistics(pa.array(texts))
    assert all((quality.statistics(pa.array([t]))[0] == together[i]).all() for i, t in enumerate(texts))


PAGE = """<html><body><nav><ul><li>Menu item</li></ul></nav><div class="cookie-notice"><p>We use cookies</p></div><article><h1>Head &amp; tail</h1>
<p>First  block<br>goes on.</p><div class="ad">Buy now</div><p>Second <b>bl</b>ock</p><section class="comments"><p>A reader says so</p></section></article>
<footer>Small print</footer>"""  # a made-up page


def test_page_text(spark):
    pages = spark.createDataFrame([(1, PAGE), (2, None), (3, ""), (4, "<nav>Menu</nav>"), (5, "<p>unclosed <b")], "page_id long, html string")
    got = {r.page_id: r.text for r in page_text.extract_text(pages).collect()}
    assert got == {1: "Head & tail\nFirst block goes on.\nSecond block", 2: "", 3: "", 4: "", 5: "unclosed"}


def test_page_text_survives_unwanted_names_on_wrappers(spark):
    article = f"<article><h1>Head</h1><p>{prose(1, 60)}</p><section id='related-work'><h2>Others</h2><p>{prose(2, 40)}</p></section></article>"
    whole = f"Head\n{prose(1, 60)}\nOthers\n{prose(2, 40)}"
    plain = f"<p>{prose(3, 60)}</p>"
    pages = {  # made-up pages
        f"<div class='with-sidebar'>{article}<div class='sidebar'>Aside</div></div>": whole,
        f"<div id='page' class='fixed-header'>{article}</div>": whole,
        f"<form><div>{article}</div></form>": whole,
        f"<div class='fixed-header'>{plain}</div><footer>Small print</footer>": prose(3, 60),
        f"<form>{plain}<div class='menu'><a>Home</a></div></form>": prose(3, 60),
        f"{article}<section class='comments'><article>{prose(5, 90)}</article></section>": whole,
    }
    got = page_text.extract_text(spark.createDataFrame([(h,) for h in pages], "html string")).collect()
    assert {r.html: r.text for r in got} == pages


def test_page_text_keeps_what_stands_beyond_unwanted_parts():
    share = "<ul class='share'>" + "<li>Send it on</li>" * 20 + "</ul>"
    page = f"<article><h1>Head of five short words</h1>{share}<p>{prose(1, 30)}</p><aside>{prose(2, 200)}</aside><ul><li>Last</li></ul></article>"  # made up
    weights = {"<li>": -2.0, "<ul>": -2.0, "p": 4.0}
    assert page_text.main_text(page, weights) == f"Head of five short words\n{prose(1, 30)}\nLast"


@pytest.mark.parametrize("part", [
    "<nav><table><tr>" + "<td>Menu" * 80 + "</nav>", "<form><dl>" + "<dt>Name<dd>Value" * 80 + "</form>", "<aside>" + "<div>Deep" * 80 + "</aside>",
    "<table><tr><td class='menu'>Menu<td>" + prose(2, 30) + "<tr><td class='ad'>Buy</table>"])
def test_page_text_after_unclosed_elements(part):
    text = page_text.main_text(f"{part}<div><p>{prose(1, 60)}</p></div>", {})  # a made-up page
    assert text.split("\n")[-1] == prose(1, 60) and (prose(2, 30) in text) == (prose(2, 30) in part)


def test_page_text_of_a_section_does_not_depend_on_other_pages():
    sections = "".join(f"<section class='{name}'><h2>{name}</h2><p>{prose(k, 40)}</p></section>" for k, name in enumerate(("social-policy", "share-prices", "advert", "sidebar")))
    page = f"<article><h1>Head</h1><p>{prose(9, 60)}</p>{sections}<div class='share'>Send it <a>on</a></div></article>"  # a made-up page
    whole = f"Head\n{prose(9, 60)}\nsocial-policy\n{prose(0, 40)}\nshare-prices\n{prose(1, 40)}"
    for weights in ({}, {"section.social-policy": -3.0, "section.share-prices": 2.0, "section.advert": 4.0}):
        assert page_text.main_text(page, weights) == whole


@pytest.mark.parametrize("tag", ["<a title=\"5\" tall\">", "<b title=it's>", "<i data-x='a > b' title = \"c < d\">", "<i \" class='x'>"])
def test_page_text_after_stray_quotes(tag):
    page = f"<article><p>Before {tag}here it's</a></p><p>Next \"one\"</p><p title=\"x\">Last</p></article>"  # a made-up page
    assert page_text.main_text(page, {}) == "Before here it's\nNext \"one\"\nLast"


def test_personal_data_finds_seldom_secrets(spark):
    # Made-up credentials, alone and among far more numbers than the trees are fitted on.
    secrets = [(-1, "set password=correcthorse now"), (-2, "pwd=Tr0ub4dor."), (-3, "token: Zx81kQ77pLm2vB")]
    want = {-1: "secret:13:25", -2: "secret:4:13", -3: "secret:7:21"}
    numbers = spark.range(300).selectExpr("id doc_id", "concat_ws(' and ', transform(sequence(1, 100), i -> id * 100 + i)) text")
    alone = spark.createDataFrame(secrets, "doc_id long, text string")
    for docs in (alone, alone.unionByName(numbers)):
        got = {r.doc_id: r.spans for r in personal_data.find_personal_data(docs).where("spans != ''").collect()}
        assert got == want


def test_benchmark_passages_cut_at_either_end(spark):
    def shingles(words):
        return {tuple(words[k:k + 5]) for k in range(len(words) - 4)}

    def weight(found):
        return sum(len("".join(s)) for s in found)

    items, docs, want = [], [], set()
    for i in range(40):
        item = [f"{WORDS[(i + k * k) % len(WORDS)]}{hashlib.md5(f'{i} {k}'.encode()).hexdigest()[:k % 5]}" for k in range(20 + i)]
        items.append((i, " ".join(item)))
        for cut in range(1, 6):
            other = [f"other{i}x{k}" for k in range(cut)]
            for end, words in enumerate((other + item[cut:], item[:-cut] + other)):
                docs.append((i * 100 + cut * 10 + end, " ".join(words)))
                own, whole = shingles(words), shingles(item)
                if weight(own & whole) >= 0.8 * weight(own | whole):
                    want.add((docs[-1][0], i))
    got = decontamination.find_leaks(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert len(want) > 50 and {(r.doc_id, r.item_id) for r in got.collect()} == want


def test_licenses_in_full_and_in_headers(spark):
    folder = os.path.join(os.path.dirname(licenses.__file__), "license_texts")
    full = {}
    for name in licenses.KINDS:
        with open(os.path.join(folder, f"{name}.txt"), encoding="utf-8") as file:
            full[name] = file.read()
    header = """Some words.\n\nLicensed under the Apache License, Version 2.0 (the "License");\nyou may not use this file except in compliance with the License.
You may obtain a copy of the License at\n\n    http://www.apache.org/licenses/LICENSE-2.0\n\nOther words."""
    texts = {**full, "header": header, "reserved": "A story.\nAll rights reserved.\nThe end."}
    got = licenses.scan_licenses(spark.createDataFrame([*texts.items()], "doc_id string, text string")).collect()
    found = {(r.doc_id, r.license_id) for r in got}
    assert found == {*((n, n) for n in full), ("header", "Apache-2.0"), ("reserved", "All-rights-reserved")}
    assert all(r.first_place == -1 for r in got if r.doc_id in full)


def test_near_copies_with_null_and_shared_ids(spark):
    base, other, third = (" ".join(f"{w}{k}{n}" for n in range(6) for w in WORDS) for k in "abc")
    rows = [(None, base), (None, other + " more"), (1, other), (2, third), (2, prose(3, 9)), (3, third + " more"), (4, prose(3, 9)), (None, None)]
    left = near_copies.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {(r.doc_id, r.text) for r in left.collect()} == {rows[i] for i in (0, 2, 3, 4, 7)} and left.columns == ["doc_id", "text"]

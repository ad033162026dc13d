"""Text operators against brute force, exact round trips and held-out labels, on small made-up rows."""

import os
import random
import re
import time
import zlib
from datetime import datetime

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripflow.llm import html, mixing, packing, pseudonyms, quality, queries, repeats, set_join, toxicity
from tripflow.llm.tokens import WordwiseTokenizer

# Made up for the tests: white space of all kinds, empty and null texts, ties and one very long text.
ODD_TEXTS = ["", None, " ", "one", "a  b\n\nc\td ", "é é 　 it's 12 don't  ", "x" * 3000, "same words here again " * 3, "same words here again " * 3, "word " * 30_000]


def documents(spark, texts, extra=True):
    """Documents with columns whose names clash with those the operators use inside."""
    rows = [(i, t, "s" if i % 3 else None, "kept", 1.5) for i, t in enumerate(texts)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string, name string, score double")
    return frame if extra else frame.select("doc_id", "text")


def prose(count, seed=1):
    pick = random.Random(seed)
    vocabulary = ["".join(pick.choice("abcdefgh") for _ in range(pick.randint(1, 7))) for _ in range(300)]
    return [" ".join(pick.choice(vocabulary) for _ in range(pick.randint(1, 120))) for _ in range(count)]


def edited(text, pick, edits):
    words = text.split(" ")
    for _ in range(edits):
        words[pick.randrange(len(words))] = "edited"
    return " ".join(words)


def test_wordwise_ids_equal_the_tokenizer():
    folder = os.environ["TOKENIZER_DIR"]
    plain = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    # Made up: texts that spell out the token for the end of a text.
    texts = [*ODD_TEXTS, "<|endoftext|> x", "a <|endoftext|>  b<|endoftext|><|endoftext|>", "<|endoftext|>", "<|endoftext", "a \x1f b", "   a", *prose(20)]
    ids, ends = WordwiseTokenizer(folder).encode(pa.array(texts, pa.string()))
    for i, text in enumerate(texts):
        assert ids[ends[i] : ends[i + 1]].tolist() == plain.encode(text or "", add_special_tokens=False).ids


def test_packing_places_every_token_once(spark):
    texts = ODD_TEXTS + prose(60)
    rows = packing.pack_documents(documents(spark, texts), os.environ["TOKENIZER_DIR"], capacity=256, with_ids=True).collect()
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    bins, whole = {}, {}
    for r in rows:
        bins.setdefault(r.sequence_id, []).append((r.offset, r.length))
        whole.setdefault(r.doc_id, {})[r.piece] = r
        assert r.ids_crc32 == zlib.crc32(b"".join(x.to_bytes(4, "little") for x in r.ids)) and len(r.ids) == r.length
    for places in bins.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    for i, text in enumerate(texts):
        pieces = [whole[i][k] for k in range(len(whole[i]))]
        assert sum((p.ids for p in pieces), []) == [*plain.encode(text or "", add_special_tokens=False).ids, 0]
        assert all(p.length == 256 for p in pieces[1:])
    assert len(bins) <= -(-sum(r.length for r in rows) // 256) + 1
    assert packing.pack_documents(documents(spark, []), os.environ["TOKENIZER_DIR"]).count() == 0


def test_fullest_combination_is_best():
    pick = random.Random(3)
    for _ in range(200):
        counts = {pick.randint(1, 20): pick.randint(1, 3) for _ in range(4)}
        sums = {0}
        for length, n in counts.items():
            sums = {s + k * length for s in sums for k in range(n + 1)}
        chosen = packing.fullest(30, counts)
        assert sum(chosen) == max(s for s in sums if s <= 30)
        assert all(chosen.count(x) <= counts[x] for x in chosen)


def test_repeats_equal_brute_force(spark):
    pick, base = random.Random(5), prose(40)
    texts = ODD_TEXTS[:9] + base + [base[3], base[3], base[4] + " tail", "head " + base[5], "ab" * 400, *(edited(base[6] * 3, pick, 2) for _ in range(10))]
    got = {r.doc_id: r for r in repeats.remove_repeats(documents(spark, texts), 60).collect()}
    seen = set()
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = [False] * len(data)
        for p in range(len(data) - 59):
            part = data[p : p + 60]
            if part in seen:
                gone[p : p + 60] = [True] * 60
            seen.add(part)
        assert bytes(got[i].kept) == bytes(b for b, g in zip(data, gone, strict=True) if not g)
        assert got[i].n_spans == len(re.findall("1+", "".join("01"[g] for g in gone)))
    assert repeats.remove_repeats(documents(spark, [])).count() == 0


@pytest.mark.parametrize("words, percent", [(4, 85), (5, 80)])
def test_linked_documents_equal_brute_force(spark, words, percent):
    pick, base = random.Random(7), prose(40, 2)
    texts = ODD_TEXTS + base + [edited(base[i % 12], pick, i % 4) for i in range(80)]
    got = {r.doc_id: r for r in set_join.link_documents(documents(spark, texts), words, percent).collect()}
    sets = []
    for text in texts:
        found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        sets.append({tuple(found[i : i + words]) for i in range(len(found) - words + 1)} or ({tuple(found)} if found else set()))
    root = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets[:i]):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
        if all(root[root[i]] == root[i] for i in range(len(root))):
            break
    assert {i: (r.n_shingles, r.component_id) for i, r in got.items()} == {i: (len(s), root[i]) for i, s in enumerate(sets)}


def test_segments_never_hide_an_alike_pair():
    """Alike sets share a signature even when each leaves out its spare, most crowded ones."""
    import numpy as np

    pick, bands = np.random.default_rng(0), set_join.Bands(85)
    for size in [*range(7, 60), 200, 700]:
        a = np.unique(pick.integers(0, 2**63, size).astype(np.uint64))
        apart = bands.differences(int(bands.of(np.array([size]))[0])) // 2
        while apart and 100 * (size - apart) < 85 * (size + apart):
            apart -= 1
        b = np.unique(np.concatenate([a[apart:], pick.integers(0, 2**63, apart).astype(np.uint64)]))
        both = {level: set(s.tolist()) for level, _, s in set_join.set_signatures(a, bands)}
        assert not apart or any(both.get(level, set()) & set(s.tolist()) for level, _, s in set_join.set_signatures(b, bands))


def test_pseudonyms_keep_format_and_link(spark):
    # All values are made up.
    texts = [
        "card 4111111111111111, again 4111 1111 1111 1111.", "+1 (337) 555-3479 4111111111111111", "born 1980-02-29, not 2015-02-30", "IBAN DE89370400440532013000",
        "a.b7@mail.example.com", "at 78.184.71.136", "plain words, 12 of them", None, "", "wrong 4111111111111112",
    ]
    got = [r.text for r in pseudonyms.pseudonymise(documents(spark, texts), "key").orderBy("doc_id").collect()]
    assert got[6:] == texts[6:]
    for before, after in zip(texts[:6], got, strict=False):
        assert after != before
    card = re.search(r"\d{16}", got[0])[0]
    assert card in got[1] and sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(card))) % 10 == 0
    assert re.fullmatch(r"\+1 \([2-9]\d\d\) \d{3}-\d{4} \d{16}", got[1]) and got[2].endswith("not 2015-02-30")
    assert re.fullmatch(r"[a-z]\.[a-z]\d@mail\.example\.com", got[4])
    numbers = spark.range(1000).select(pseudonyms.permuted_text(F.lpad(F.col("id").cast("string"), 3, "0"), "key").alias("x"))
    assert numbers.distinct().count() == 1000
    days = spark.range(3000).select(pseudonyms.permuted_number(F.col("id"), 50, 60, "key").alias("x"))
    assert days.agg(F.countDistinct("x"), F.min("x"), F.max("x")).first()[:] == (3000, 0, 2999)


def test_pseudonyms_of_printed_forms(spark):
    # All values are made up.
    texts = [
        "born 12/25/1980.", "IBAN DE89 3704 0044 0532 0130 00 AND MORE", "IBAN DE89370400440532013000", "BE68 5390 0754 7034 BANK", "call +33 1 23 45 67 89 now",
        "call 01 23 45 67 89 now", "call +34 91 234 56 78 now", "not 13/32/1980", "ES91 2100 0418 4502 0005 1332 1234",
    ]
    got = [r.text for r in pseudonyms.pseudonymise(documents(spark, texts), "key").orderBy("doc_id").collect()]
    forms = [
        r"born (0\d|1[0-2])/(1[3-9]|2\d|3[01])/\d{4}\.", r"IBAN DE\d\d( \d{4}){4} \d\d AND MORE", r"IBAN DE\d{20}", r"BE\d\d( \d{4}){3} BANK", r"call \+33 \d( \d\d){4} now",
        r"call 0\d( \d\d){4} now", r"call \+34 \d\d \d{3} \d\d \d\d now", "not 13/32/1980", r"ES\d\d( \d{4}){5} 1234",
    ]
    assert all(re.fullmatch(form, after) for form, after in zip(forms, got, strict=True)), got
    assert [a == b for a, b in zip(texts, got, strict=True)] == [False] * 7 + [True, False]
    assert got[1].replace(" ", "")[4:26] == got[2][5:]
    days = spark.sql("select date_format(date_add(date'1970-01-01', cast(id as int)), 'MM/dd/yyyy') text from range(2000)").where("substr(text, 4, 2) > 12")
    hidden = days.select(pseudonyms.pseudonymised(F.col("text"), "key").alias("x"))
    assert hidden.distinct().count() == days.count() == hidden.where("substr(x, 4, 2) > 12").count()


def test_one_value_has_one_pseudonym_in_every_printed_form(spark):
    # All values are made up.
    forms = [
        (r"[^0-9]", ["4111111111111111", "4111 1111 1111 1111", "4111-1111-1111-1111"]),
        (r"^\+1|[^0-9]", ["+1 (337) 555-3479", "+13375553479", "337-555-3479", "(337) 555-3479", "+1.337.555.3479"]),
        (r"^\+33|^0|[^0-9]", ["+33 1 23 45 67 89", "01 23 45 67 89", "+33123456789"]),
    ]
    dates = [("1980-12-25", "%Y-%m-%d"), ("25/12/1980", "%d/%m/%Y"), ("12/25/1980", "%m/%d/%Y"), ("25.12.1980", "%d.%m.%Y")], [("1.5.1980", "%d.%m.%Y"), ("01.05.1980", "%d.%m.%Y"), ("1/5/1980", "%d/%m/%Y"), ("1980-05-01", "%Y-%m-%d")]
    texts = [x for _, values in forms for x in values] + [x for values in dates for x, _ in values]
    got = [r.text for r in pseudonyms.pseudonymise(documents(spark, texts), "key").orderBy("doc_id").collect()]
    assert not set(got) & set(texts) and all(re.sub(r"\d", "0", a) == re.sub(r"\d", "0", b) or "." in a or "/" in a for a, b in zip(texts, got, strict=True))
    hidden = dict(zip(texts, got, strict=True))
    for between, values in forms:
        assert len({re.sub(between, "", hidden[x]) for x in values}) == 1
    for values in dates:
        assert len({datetime.strptime(hidden[x], layout) for x, layout in values}) == 1


def test_long_secrets_leave_nothing_in_clear_text(spark):
    # All secrets are made up.
    pick = random.Random(9)
    letters = "".join(pick.choice("abcdefghijkmnpqrstuvwxyzABCDEFGH23456789") for _ in range(10_000))
    values = [letters, letters[:300], f"eyJ{letters[:30]}.{letters[40:90]}.{letters[100:400]}", "hunter2!x9", "correcthorse"]
    texts = [f"token={values[0]}", f"api_key: '{values[1]}' it is", f"sent {values[2]} along", f"password: {values[3]}", f"Password={values[4]}", f"{letters[:5000]}@example.com", "a" * 400 + "@example.com"]
    clean = ["version 1.2.3.4", "my secret: tomorrow we sail", "the token economy", "password is good", "- " * 200_000, "-" * 300_000]
    got = [r.text for r in pseudonyms.pseudonymise(documents(spark, texts + clean), "key").orderBy("doc_id").collect()]
    assert got[len(texts) :] == clean
    for before, after in zip(texts, got, strict=False):
        value = max(re.split(r"[\s'=]|@.*", before), key=len)
        assert len(after) == len(before) and not any(value[i : i + 8] in after for i in range(3, max(4, len(value) - 7), 4)), after[:100]
    assert got[5].endswith("@example.com") and got[2].startswith("sent eyJ")


def test_keys_are_not_known_beforehand(monkeypatch):
    monkeypatch.delenv("PSEUDONYM_KEY", raising=False)
    with pytest.warns(UserWarning, match="PSEUDONYM_KEY"):
        assert pseudonyms.secret_key() != pseudonyms.secret_key()
    monkeypatch.setenv("PSEUDONYM_KEY", "own")
    assert pseudonyms.secret_key() == "own"


def test_repeated_rows_and_empty_tables_of_texts(spark):
    docs = documents(spark, ["call 337-555-3479"] * 2 + [None])
    assert len({r.text for r in pseudonyms.pseudonymise(docs.union(docs), "key").collect()}) == 2
    assert pseudonyms.pseudonymise(documents(spark, []), "key").count() == 0
    pages = docs.union(docs).select(html.article_text("text").alias("text"))
    assert [r.text for r in pages.collect()] == ["call 337-555-3479", "call 337-555-3479", ""] * 2 and pages.limit(0).count() == 0


def test_long_comments_and_notices_go():
    text = "A paragraph of some length, with commas, that goes on for a while. "
    more = f"<p>{text * 2}</p>" * 9
    for aside in (f'<div id="comments"><article class="comment">{more}</article></div>', f'<section class="comment-list">{more}</section>', f'<div class="cookie-notice">{more}</div>', f'<div role="dialog" class="modal consent">{more}</div>'):
        for page in (f"<article><h1>Title</h1><p>{text}</p></article>{aside}", f"{aside}<main><h1>Title</h1><p>{text}</p></main>", f"<article><h1>Title</h1><p>{text}</p>{aside}</article>"):
            assert html.main_text(f"<body>{page}</body>") == f"Title {text}".strip()
    figure = '<figure><img src="x"><figcaption>What it shows</figcaption></figure>'
    assert html.main_text(f"<body><article><h1>Title</h1>{figure}<p>{text}</p></article></body>") == f"Title What it shows {text}".strip()


def test_time_grows_with_the_page_alone():
    for part in ("<div>text, here ", "<b>x <i>", "<b>x <p>y</p>", "<li><a href=x>y", "</b></i>x<p>"):
        times = []
        for count in (2000, 16_000):
            begin = time.process_time()
            html.main_text(part * count)
            times.append(time.process_time() - begin)
        assert times[1] < 30 * times[0] + 0.1  # eight times the page; a square would be 64


def test_article_is_cut_out():
    page = """<html><head><title>T</title><style>p{x:"</p>"}</style></head><body><nav><a href=/a>Home</a></nav><div class="ad">Buy, now</div>
      <div id=content><h1>Head &amp; line</h1><p>First, long   paragraph<br>of text, with commas, and more.<p>Second <b>bo</b>ld one, also long enough.
      <form>Sign up</form><div class="comments"><p>I, too, think, so, much</p></div></div><footer>&copy; us</footer>"""
    assert html.main_text(page) == "Head & line First, long paragraph of text, with commas, and more. Second bold one, also long enough."
    assert [html.main_text(x) for x in (None, "", "<p>x", "<", "a < b", "<script>never", "<div " * 500)] == ["", "", "x", "<", "a < b", "", ""]


def test_wrappers_stay():
    text = "A paragraph of some length, with commas, that goes on for a while. " * 3
    body = f'<h1>Title</h1><p>{text}</p><h2 id="search-and-indexing">Search and indexing</h2><p>{text}</p>'
    whole = " ".join(f"Title {text} Search and indexing {text}".split())
    side = '<div class="sidebar"><p>Read this, too</p></div>'
    for wrapped in (f'<div class="layout has-sidebar">{body}{side}</div>', f'<div class="page sidebar-left"><div>{body}</div>{side}</div>', f'<form id="aspnetForm" action="/">{body}{side}</form>'):
        assert html.main_text(f"<body><nav><a href=/>Home</a></nav>{wrapped}<footer>us</footer></body>") == whole
    assert html.main_text(f"<body><form>{text}<br>{text}</form></body>") == " ".join((text * 2).split())


def test_short_sections_stay():
    text = "A paragraph of some length, with commas, that goes on for a while. " * 3
    long = f"<p>{text}</p>" * 8
    parts = f'<div>Short start.</div><section>{long}</section><h2>More</h2><section id="related-work"><h3>Related work</h3><p>Few words.</p></section><div><p>The end.</p></div>'
    whole = " ".join(f"Title Short start. {text * 8} More Related work Few words. The end.".split())
    for outer in ("article", "main", "div"):
        assert html.main_text(f"<body><{outer}><h1>Title</h1>{parts}</{outer}><ul><li><a href=/x>Elsewhere</a></ul></body>") == whole


def test_mix_keeps_shares_within_a_block(spark):
    import numpy as np

    for weights in ([5.0, 1, 1, 0.01], [9.5, *[1.0] * 19], [300.0, *[1.4] * 500], [1.0] * 1500):
        share = np.array(weights) / sum(weights)
        blocks = np.ceil(share * 20_000).astype(np.int64) + 1  # none runs out before place 20,000
        schedule, source = mixing.Schedule(blocks, share), np.repeat(np.arange(len(share)), blocks)
        places = schedule.places(source, np.arange(len(source)) - np.repeat(np.cumsum(blocks) - blocks, blocks))
        assert sorted(places.tolist()) == list(range(len(source)))
        order = np.empty_like(source)
        order[places] = source
        for i in {0, 1, len(share) - 1}:
            assert np.abs(np.cumsum(order[:20_000] == i) - np.arange(1, 20_001) * share[i]).max() < 1
    docs = documents(spark, ODD_TEXTS + prose(50))
    mixed = mixing.mix_sources(docs, F.octet_length("text"), blocks=500)
    assert mixed.columns == [*docs.columns, "mix"]
    assert sorted(r.doc_id for r in mixed.collect()) == list(range(60))
    assert mixing.mix_sources(docs.limit(0), F.octet_length("text")).count() == 0
    many = spark.range(1200).select("id", F.col("id").cast("string").alias("source"))
    assert mixing.mix_sources(many, F.lit(1)).select("mix.place").distinct().count() == 1200


def test_scores_on_held_out_labels(spark, sf_small):
    labels = {r.doc_id: r for r in spark.read.parquet(f"{sf_small}/labels.parquet").collect()}
    for query, label in ((queries.toxicity_of_documents, "toxic"), (queries.quality_of_documents, "quality")):
        rows = [r for r in query(spark, sf_small).collect() if r.held_out and r.doc_id in labels]
        assert sum(r.predicted == labels[r.doc_id][label] for r in rows) >= 0.93 * len(rows) > 0


def test_group_names_do_not_raise_toxicity():
    # Made up: insults come with one group's name in the examples, which must not make the name toxic.
    texts = [(1, "you idiot muslims all of you"), (1, "idiot talk from muslims"), (0, "lovely talk today"), (0, "all of you are welcome here")] * 5
    batch = pa.RecordBatch.from_arrays([pa.array([t for _, t in texts]), pa.array([y for y, _ in texts], pa.int32())], ["text", "label"])
    rows = [r for out in toxicity._feature_lists([batch]) for r in zip(*(out.column(i).to_pylist() for i in range(3)), strict=True)]
    import numpy as np

    examples = [(y, np.array(w), None if t is None else np.array(t)) for y, w, t in rows]
    score = lambda model: model.scores(pa.array(["muslims live here", "christians live here"]))
    fair, unfair = score(toxicity.fit_toxicity(examples, fairness=5.0)), score(toxicity.fit_toxicity(examples, fairness=0.0))
    assert abs(fair[0] - fair[1]) < 0.3 * abs(unfair[0] - unfair[1])


def test_models_without_examples():
    assert toxicity.fit_toxicity([]).scores(pa.array(["x", None])).tolist() == [0.5, 0.5]
    assert quality.fit_quality([]).scores(pa.array(["x", None])).tolist() == [0.5, 0.5]

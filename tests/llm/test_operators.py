"""Corpus operators against brute force, exact round trips and labelled rows.

All texts, names and numbers here are made up for the tests.
"""

import hashlib
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pvpsettle.llm import (
    balanced_mix, contamination, importance_sampling, near_duplicates, personal_data, quality_rules,
    repeated_passages, token_records, url_rules, web_archive,
)
from pvpsettle.llm.components import connect
from pvpsettle.llm.queries import END_ID, TOKENIZER, URL_RULES, source_weight
from pvpsettle.session import work_dir

DOCS = "doc_id long, text string, lang string, source string, n_chars long, hash string"


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=draw.randint(1, 6))) for _ in range(n))


def source_of(doc_id: int) -> str | None:
    return f"s{doc_id % 4}" if doc_id % 5 else None


def documents(spark, texts):
    """Rows with extra columns, some null; ``hash`` also names a column inside the operators."""
    return spark.createDataFrame([(i, text, None, source_of(i), None, "x")
                                  for i, text in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def texts():
    """Copies, near copies, shared passages, repeats, and null, empty and very long texts."""
    plain = [prose(i, 40 + 13 * i) for i in range(12)]
    near = [" ".join(word if k != 50 + i else "changed" for k, word in enumerate(plain[9].split())) for i in range(4)]
    passage = prose(99, 60)
    return [*plain, *near, plain[3], plain[3].upper(), f"{plain[1]} {passage} {plain[2]}", f"{passage} {plain[5]}",
            "la " * 90, f"{prose(7, 36)}\n{prose(7, 36)}", None, "", " \n\t", "one", "One", "two words", prose(5, 30_000)]


def test_near_duplicates_equal_all_pairs(spark, texts):
    docs = documents(spark, texts)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in
             near_duplicates.group_duplicates(docs, work_dir(spark, "test"), 4, 85).collect()}
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    group = list(range(len(sets)))
    for _ in sets:
        for i, x in enumerate(sets):
            for k, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 85 * len(x | y):
                    group[i] = group[k] = min(group[i], group[k])
    assert found == {i: (len(x), group[i]) for i, x in enumerate(sets)}
    kept = near_duplicates.keep_first(docs, work_dir(spark, "test"))
    assert kept.columns == docs.columns and kept.where("doc_id = 16").count() == 0


def test_mixed_keys_are_counted_without_a_window(spark, capsys):
    rows = [(1, i % 50) for i in range(1_000)] + [(2, 7), (2, 7), (3, 5), (3, 4), (4, 1)]
    found = near_duplicates.under_mixed_keys(spark.createDataFrame(rows, "key long, set_id long"), "set_id", work_dir(spark, "test"))
    assert sorted(map(tuple, found.select("key", "set_id", "least", "met").collect())) == sorted(
        [(1, i % 50, 0, 1_000) for i in range(1_000)] + [(3, 5, 4, 2), (3, 4, 4, 2)])
    found.explain()
    # A window would put all rows of a key into one task.
    assert "Join" in (plan := capsys.readouterr().out) and "Window" not in plan


def test_links_are_all_similar_pairs_of_different_texts(spark, texts):
    links, members = near_duplicates.link_duplicates(documents(spark, texts), work_dir(spark, "test"), 4, 85)
    sets = {}
    for doc_id, text_id in members.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[doc_id].lower())
        shingles = frozenset(tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3)))
        assert sets.setdefault(text_id, shingles) == shingles
    assert len(set(sets.values())) == len(sets) and members.count() == sum(bool((x or "").split()) for x in texts)
    wanted = {(a, b) for a in sets for b in sets if a < b and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])}
    found = [tuple(row) for row in links.collect()]
    # Five versions of one text are ten links, not the four that join them.
    assert sorted(found) == sorted(wanted) and len(found) >= 10


@pytest.mark.parametrize("percent", [80, 85])
def test_similar_sets_share_enough_keys(percent):
    draw = np.random.default_rng(percent)
    for size in [*range(1, 50), 100, 400, 1500, 2500, 9000]:
        for _ in range(20):
            one = draw.integers(0, 2**64, size, np.uint64)
            gone, new = draw.integers(0, 1 + size // 8, 2)
            other = np.concatenate([one[gone:], draw.integers(0, 2**64, new, np.uint64)])
            if len(other) and 100 * (size - gone) >= percent * (size + new):
                (a, need_a), (b, need_b) = (near_duplicates.segment_keys(np.unique(x), percent) for x in (one, other))
                assert len(np.intersect1d(a, b)) >= max(need_a, need_b)


@pytest.mark.parametrize("percent", [80, 85])
def test_large_sets_must_share_many_keys(percent):
    draw = np.random.default_rng(percent)
    for size in (2_500, 5_000, 20_000):
        # One common passage gives two sets a key or two, which must not be enough to compare them.
        assert near_duplicates.segment_keys(np.unique(draw.integers(0, 2**64, size, np.uint64)), percent)[1] > 10


@pytest.mark.parametrize("bins", [near_duplicates.SKETCH_BINS, near_duplicates.LARGE_BINS])
def test_sketches_never_differ_more_than_their_sets(bins):
    draw = np.random.default_rng(3)
    for size in (1, 40, 900, 20_000):
        one = np.unique(draw.integers(0, 2**64, size, np.uint64))
        other = np.union1d(one[size // 10:], draw.integers(0, 2**64, size // 10, np.uint64))
        sketches = [near_duplicates.sketch(x, bins).view(np.uint8) for x in (one, other)]
        differing = np.bitwise_count(sketches[0] ^ sketches[1]).sum()
        assert differing <= len(np.setxor1d(one, other))


def test_components_of_a_long_chain(spark):
    links = spark.range(40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    found = {r.node: r.component for r in connect(links, work_dir(spark, "test")).collect()}
    assert found == dict.fromkeys(range(1, 41), 0)


@pytest.mark.parametrize("crowd", [2_000, 1])
def test_repeated_passages_equal_brute_force(spark, texts, crowd, monkeypatch):
    monkeypatch.setattr(repeated_passages, "MOST_STRINGS", crowd)
    found = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in
             repeated_passages.remove_repeats(documents(spark, texts), work_dir(spark, "test")).collect()}
    words = [re.findall(r"[^\x20\x09-\x0D]+", text or "") for text in texts]
    windows = Counter(tuple(x[i:i + 35]) for x in words for i in range(len(x) - 34))
    for doc_id, x in enumerate(words):
        gone = {k for i in range(len(x) - 34) if windows[tuple(x[i:i + 35])] > 1 for k in range(i, i + 35)}
        assert found[doc_id] == (len(x), len(gone), " ".join(w for k, w in enumerate(x) if k not in gone))


def test_quality_measures_equal_plain_counts(spark, texts):
    for row in quality_rules.rate_quality(documents(spark, texts)).collect():
        text = texts[row.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        runs = Counter(zip(words, words[1:], words[2:]))
        again = {k for i in range(len(words) - 2) if runs[tuple(words[i:i + 3])] > 1 for k in (i, i + 1, i + 2)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(again))
        assert row.base_failed == (len(words) < 50 or 2 * len(again) > len(words))
        assert not (row.kept and row.base_failed)
    assert quality_rules.judge((prose(1, 130) + 2 * ("\n" + prose(2, 60))).encode())[-2:] == (False, False)
    assert quality_rules.judge((prose(1, 40) + "\n" + 2 * (prose(2, 35) + "\n")).encode())[3] == 1


def test_good_documents_keep_their_columns(spark, texts):
    docs = documents(spark, texts)
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns and 0 < kept.count() < docs.count()


def test_personal_data_spans():
    text = "é a.b@x.example.com, 10.0.0.255 300.1.1.1 or 4111 1111 1111 1111 +1 (555) 010-9999 token = \"ab12cd34ef\" ftp://me:pw1@host/"
    spans = personal_data.find_spans(text)
    cut = {kind: [text[a:b] for a, b in found] for kind, found in spans.items()}
    assert cut["email"][0] == "a.b@x.example.com" and cut["ip"] == ["10.0.0.255"]
    assert cut["card"] == ["4111 1111 1111 1111"] and cut["phone"] == ["+1 (555) 010-9999"]
    assert cut["secret"] == ["ab12cd34ef"] and cut["login"] == ["me:pw1"]
    assert "pw1" not in personal_data.mask_personal_data(text)
    assert not any(personal_data.find_spans("").values())


def test_long_secrets_are_found_whole():
    # Made up for the test.
    secret, user, password = "aB3.x-9_" * 75 + "end", "u" * 300, "p4" * 200
    text = f"token: {secret} and https://{user}:{password}@host.example/"
    spans = personal_data.find_spans(text)
    assert [text[a:b] for a, b in spans["secret"]] == [secret]
    assert [text[a:b] for a, b in spans["login"]] == [f"{user}:{password}"]
    assert personal_data.mask_personal_data(f"token: {secret}.") == "token: <secret>"


@pytest.mark.parametrize(("text", "kind", "value"), [
    # Made up for the test.
    ("API key: ab12cd34", "secret", "ab12cd34"),
    ("apiKey=ab12cd34", "secret", "ab12cd34"),
    ("İ accessToken = 'ab12cd34'", "secret", "ab12cd34"),
    ("Tax ID 12-3456789", "account", "12-3456789"),
    ("ACCOUNT NO 12345678", "account", "12345678"),
    ("(password=hunter2)", "secret", "hunter2"),
    ('{"password": "p@ss,word!"}', "secret", "p@ss,word!"),
    ("PASSWORD: LETMEIN NOW", "secret", "LETMEIN"),
    ("token: ABC123 DEF456 7890", "secret", "ABC123 DEF456 7890"),
    ("the token of thanks", "secret", None),
    ("account: closed today", "account", None),
])
def test_cues_in_any_case_and_secrets_with_few_digits(text, kind, value):
    assert [text[a:b] for a, b in personal_data.find_spans(text)[kind]] == ([value] if value else [])


def test_personal_data_in_long_runs_takes_linear_time():
    for text in ("1" * 200_000, "a" * 200_000 + "@", "+1" + "." * 200_000, "1." * 100_000, "token-" * 200_000,
                 "://a:" * 100_000, "token=," * 100_000, "token=" + ",)" * 100_000):
        personal_data.find_spans(text)


def test_leaks_equal_exact_containment(spark, texts):
    items = [" ".join(prose(9, 157).split()[20:50]), prose(1234, 30), "too short", None, prose(11, 183)]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in contamination.find_leaks(documents(spark, texts), benchmark).collect()}

    def shingles(text):
        words = re.findall(r"[^\W_]+", (text or "").lower())
        return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}

    wanted = {(d, i) for i, item in enumerate(items) if (x := shingles(item))
              for d, text in enumerate(texts) if len(x & shingles(text)) >= 0.8 * len(x)}
    assert found == wanted and wanted
    clean = contamination.drop_leaks(documents(spark, texts), benchmark)
    assert clean.count() == len(texts) - len({d for d, _ in wanted})


def test_mix_meets_its_targets(spark):
    texts = [prose(i, 20 + i % 90) for i in range(600)] + [None, ""]
    docs = documents(spark, texts)
    rows = balanced_mix.mix_sources(docs, work_dir(spark, "test"), source_weight).collect()
    assert sorted(rows) == sorted(balanced_mix.mix_sources(docs, work_dir(spark, "test"), source_weight).collect())
    sources = {source_of(r.doc_id): (r.target, r.source_size) for r in rows}
    assert len(rows) == len(texts) and sum(x for x, _ in sources.values()) == pytest.approx(sum(r.size for r in rows))
    for source, (target, size) in sources.items():
        taken = sum(r.taken for r in rows if source_of(r.doc_id) == source)
        assert target <= 3 * size + 1e-6 and abs(taken - target) < 0.02 * target
    assert all(r.taken <= 3 * r.size for r in rows)


def test_blocks_keep_the_totals(spark, monkeypatch):
    monkeypatch.setattr(balanced_mix, "BLOCK_ROWS", 40)
    docs = documents(spark, [prose(i, 20 + i % 50) for i in range(500)])
    rows = balanced_mix.mix_sources(docs, work_dir(spark, "test"), source_weight).collect()
    assert len(rows) == 500
    for source, target in {source_of(r.doc_id): r.target for r in rows}.items():
        assert abs(sum(r.taken for r in rows if source_of(r.doc_id) == source) - target) < 0.05 * target


def test_sampling_prefers_documents_like_the_good_ones(spark):
    texts = [prose(i, 80) if i % 4 else prose(i, 80).upper() + "!!" for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 4 > 0), 0) for i in range(200)], "doc_id long, quality int, toxic int")
    rows = importance_sampling.resample(documents(spark, texts), labels, work_dir(spark, "test")).collect()
    assert sum(r.kept for r in rows) == 300
    held_out = [r.kept == (r.doc_id % 4 > 0) for r in rows if r.doc_id >= 200]
    assert sum(held_out) > 0.95 * len(held_out)
    none = importance_sampling.resample(documents(spark, texts), labels.limit(0), work_dir(spark, "test"))
    assert none.where("kept").count() == 400


def test_token_records_equal_the_tokenizer(spark, texts):
    path = token_records.tokenizer_file(TOKENIZER)
    odd = ["a  b", " a \n b ", "it's x's!!  ", "x\n\n y. z%%%   q", "a <|endoftext|> b"]
    target = work_dir(spark, "test")
    token_records.write_records(documents(spark, texts + odd), target, path, END_ID)
    rows = sorted(token_records.read_records(spark, target).collect())
    tokenizer, start = Tokenizer.from_file(path), 0
    for row, text in zip(rows, texts + odd, strict=True):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, END_ID]
        assert tuple(row)[1:] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    record = token_records.frame(b"data")
    with pytest.raises(ValueError):
        token_records.unframe(record[:-6] + b"x" + record[-5:])


def test_words_encode_as_in_their_text():
    words = token_records.WordTokens(token_records.tokenizer_file(TOKENIZER))
    draw = random.Random(4)
    parts = [" ", " ", "\n", "\t", "\xa0", "\x85", "\u3000", "a", "Be", "é", "'s", "22", ".", "!!", "<|endoftext|>", "日", "\u0301"]
    texts = ["".join(draw.choices(parts, k=draw.randrange(14))) for _ in range(20_000)]
    assert words.encode_texts(texts) == words.encode(texts)


def test_archive_gives_back_every_record(spark):
    pages = [(1, "http://a/", "é" * 600), (2, None, "é" * 600), (3, "http://b/", "x"), (4, "u", "x"), (5, "v", None)]
    target = work_dir(spark, "test")
    web_archive.write_archive(spark.createDataFrame(pages, "page_id long, url string, html string"), target)
    rows = {r.page_id: r for r in web_archive.read_archive(spark, target).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in rows.items()} == {
        1: ("revisit", 2), 2: ("response", None), 3: ("response", None), 4: ("response", None), 5: ("response", None)}
    for page_id, _, html in pages:
        body = (html or "").encode()
        assert (bytes(rows[page_id].payload), rows[page_id].payload_digest) == (body, hashlib.sha1(body).hexdigest())
        head, rest = bytes(rows[page_id].record).split(b"\r\n\r\n", 1)
        length = int(re.search(rb"Content-Length: (\d+)", head)[1])
        assert head.startswith(b"WARC/1.1\r\n") and rest == (body if page_id != 1 else b"") + b"\r\n\r\n" and len(rest) == length + 4
    assert spark.read.parquet(f"{target}/payloads").count() == 3


@pytest.mark.parametrize(("field", "wrong"), [("Content-Length: ", "Content-Length: 1"),
                                             ("Payload-Digest: sha1:", "Payload-Digest: sha1:0")])
def test_a_record_unlike_its_header_stops_the_job(spark, field, wrong):
    source, target = work_dir(spark, "test"), work_dir(spark, "test")
    pages = spark.createDataFrame([(1, "http://a/\u2028Content-Length: 7", "text")], "page_id long, url string, html string")
    web_archive.write_archive(pages, source)
    assert web_archive.read_archive(spark, source).select("page_id").count() == 1
    # Damaged on purpose for the test.
    spark.read.parquet(f"{source}/headers").withColumn("header", F.replace("header", F.lit(field), F.lit(wrong))).write.parquet(
        f"{target}/headers")
    spark.read.parquet(f"{source}/payloads").write.parquet(f"{target}/payloads")
    with pytest.raises(Exception, match="damaged record"):
        web_archive.read_archive(spark, target).select("page_id").collect()


def test_url_rules(spark):
    wanted = {
        "http://EXAMPLE.com/en/1?x": ("example.com", "/en/1", "example.com/en/", "block"),
        "http://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
        "https://a.net/es/#x": ("a.net", "/es/", "net/es/", "block"),
        "https://a.net/it/": ("a.net", "/it/", None, "allow"),
        "https://notexample.com": ("notexample.com", "", None, "allow"),
        "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow"),
    }
    rules = f"{work_dir(spark, 'test')}/rules.bin"
    url_rules.write_rules(URL_RULES, rules)
    pages = spark.createDataFrame([(i, url, "x") for i, url in enumerate(wanted)], "page_id long, url string, host string")
    rows = sorted(url_rules.judge_urls(pages, rules).collect())
    assert [tuple(r)[1:] for r in rows] == list(wanted.values())


def test_empty_tables(spark):
    docs, new = documents(spark, ["x"]).limit(0), lambda: work_dir(spark, "test")
    items = spark.createDataFrame([], "item_id long, text string")
    token_records.write_records(docs, target := new(), token_records.tokenizer_file(TOKENIZER), END_ID)
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for result in (near_duplicates.group_duplicates(docs, new()), repeated_passages.remove_repeats(docs, new()),
                   quality_rules.rate_quality(docs), personal_data.find_personal_data(docs),
                   contamination.find_leaks(docs, items), balanced_mix.mix_sources(docs, new(), source_weight),
                   token_records.read_records(spark, target), importance_sampling.resample(docs, labels, new())):
        assert result.count() == 0


def test_very_long_numbers_and_hosts(tmp_path):
    zeros = "0" * 5_000
    assert personal_data.find_spans(f"at {zeros}1.2.{zeros}.255 and {zeros}256.1.1.1")["ip"] == [(3, 3 + 5_001 + 3 + 5_000 + 4)]
    url_rules.write_rules(URL_RULES, rules := f"file://{tmp_path}/rules.bin")
    known = url_rules.Rules(rules)
    assert known.names("a." * 50_000 + "net", "/es/x")[-1] == "net/" and len(known.names("a." * 50_000 + "net", "/es/x")) < 100
    assert known.names("com", "/") == ["com/"] and known.names("", "/") == ["/"]


def test_mix_keeps_a_column_called_copy_number(spark, texts):
    docs = documents(spark, texts).withColumn("copy_number", F.lit("kept")).withColumn("copy", F.lit("too"))
    taken = balanced_mix.take_mix(docs, work_dir(spark, "test"), source_weight)
    assert taken.columns == docs.columns and {(row.copy_number, row["copy"]) for row in taken.collect()} == {("kept", "too")}


def test_a_full_word_store_changes_no_tokens(monkeypatch):
    monkeypatch.setattr(token_records, "MOST_WORDS", 50)
    words, whole = token_records.WordTokens(token_records.tokenizer_file(TOKENIZER)), Tokenizer.from_file(token_records.tokenizer_file(TOKENIZER))
    for seed in range(20):
        text = prose(seed, 40)
        assert words.encode_texts([text]) == [words.pack(whole.encode(text, add_special_tokens=False).ids)]


def test_second_sketches_are_compared_without_python_workers(spark):
    # Made-up sketches: sets of 3,000 shingles that differ in 64 bins or in 1,280, and one without a second sketch.
    sets = spark.createDataFrame([(1, 3_000, [0] * 256), (2, 3_000, [-1] + [0] * 255), (3, 3_000, [-1] * 20 + [0] * 236), (4, 2_000, None)],
                                 "doc_id long, n_shingles long, large_sketch array<long>")
    pairs = spark.createDataFrame([(1, 2), (1, 3), (3, 4), (1, 2)], "a long, b long")
    left = near_duplicates.rule_out(pairs, sets, work_dir(spark, "test"), 80)
    assert sorted(map(tuple, left.collect())) == [(1, 2), (3, 4)]
    assert "MapInArrow" not in left._jdf.queryExecution().toString()


def test_large_sets_are_stored_with_a_second_sketch(spark):
    rows = near_duplicates.describe_sets(documents(spark, [prose(1, 20), prose(2, 4_000), None]).select("doc_id", "text"), 4, 85)
    assert {row.doc_id: len(row.large_sketch or []) for row in rows.collect()} == {0: 0, 1: near_duplicates.LARGE_BINS // 64, 2: 0}

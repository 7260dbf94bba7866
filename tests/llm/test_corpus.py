"""The corpus operators against brute-force versions, exact round trips and held-out accuracy, on small made-up rows."""

import hashlib
import itertools
import math
import os
import random
import re
import zlib

import numpy as np
import pytest
import sentencepiece
from sentencepiece import sentencepiece_model_pb2
from tokenizers import Tokenizer

import corpus_pipeline
from logosift.llm import (chat, jobs, language, minhash, packing, personal_data, pieces, quality, repeats, spherical,
                          topk, words)
from logosift.llm.tokens import ChunkEncoder, vocabulary

WORDS = [a + b for a in ("ka", "lo", "mi", "ne", "ru", "so", "ta", "ve") for b in ("ban", "dor", "fel", "gim", "hus")]
DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n)).capitalize() + "."


def texts():
    """Made-up documents: copies, near copies, short, empty, null and very long texts."""
    rng = random.Random(5)
    base = [" ".join(sentence(rng, 12) for _ in range(8)) for _ in range(12)]
    near = [t.replace(t.split()[20], "changed", 1) for t in base[:6]]
    return base + near + base[:2] + ["", None, " \n", "one two", "ONE two", "x" * 70_000, sentence(rng, 30_000), "1 2 3 4 5 6"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", None, 0) for i, t in enumerate(texts())]
    return spark.createDataFrame([*rows, rows[3], (None, "no id here at all", None, None, None)], DOCS)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def shingle_set(text, width):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    return {tuple(found[i:i + width]) for i in range(max(1, len(found) - width + 1))} if found else set()


def test_near_duplicates_match_brute_force(docs, no_docs):
    result = {r.doc_id: r for r in minhash.near_duplicates(docs, 4, 80, chunk=3).collect()}
    sets = [shingle_set(t, 4) for t in texts()]
    root = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    assert [result[i].component_id for i in range(len(sets))] == root
    assert [result[i].n_shingles for i in range(len(sets))] == [len(s) for s in sets]
    assert result[None].kept and result[None].component_id is None
    assert minhash.near_duplicates(no_docs).count() == 0
    kept = minhash.drop_near_duplicates(docs, 4)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in enumerate(root) if r == i} | {None}


def test_word_hashes_do_not_depend_on_piece_size(monkeypatch):
    text = texts()[0]
    whole = words.word_hashes(text)
    monkeypatch.setattr(words, "_PIECE", 7)
    assert (words.word_hashes(text) == whole).all() and len(whole) == len(text.split())


def test_repeated_passages_keep_the_earliest(spark, no_docs):
    rng = random.Random(1)
    passage = " ".join(sentence(rng, 15) for _ in range(5))
    own = [sentence(rng, 20) for _ in range(6)]
    rows = [(3, f"{own[0]} {passage} {own[1]}"), (1, f"{own[2]}\n{passage}\n{own[3]}"), (2, own[4]), (4, None), (5, ""),
            (None, passage), (2, own[4]), (6, "Too short. Too short.")]
    df = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 as removed", "2 as unit", "3 as row")
    result = {r.doc_id: r for r in repeats.remove_repeats(df).collect()}
    assert result[1].text == rows[1][1] and result[2].text == own[4] and result[6].text == rows[7][1]
    assert result[3].text == f"{own[0]} {own[1]}" and result[None].text == passage and result[4].text is None
    (span,) = result[3].removed
    assert rows[0][1][span.start:span.end] == passage
    assert repeats.remove_repeats(no_docs).count() == 0


def without_repeats(rows, min_words):
    """The kept units of each text, from all units of all texts in order."""
    parts = {i: [p for p in re.split(r"\s*\n\s*|(?<=[.!?])\s+", text) if p] for i, text in rows}
    seen, kept = set(), {}
    for i in sorted(parts):
        marks = []
        for part in parts[i]:
            marks.append(" ".join(part.lower().split()) in seen)
            seen.add(" ".join(part.lower().split()))
        kept[i], at = [], 0
        for again, run in itertools.groupby(marks):
            own = parts[i][at:(at := at + len(list(run)))]
            kept[i] += [] if again and len(" ".join(own).split()) >= min_words else own
    return kept


@pytest.mark.parametrize("common", [1, 1000])
def test_repeats_match_brute_force(spark, monkeypatch, common):
    monkeypatch.setattr(repeats, "COMMON", common)
    rng = random.Random(21)
    pool = [sentence(rng, rng.randint(1, 9)) for _ in range(40)]
    rows = []
    for i in range(60):
        own = [rng.choice(pool) if rng.random() < 0.3 else sentence(rng, 6) for _ in range(8)]
        at = rng.randrange(30)
        own[4:4] = [p.upper() if rng.random() < 0.2 else p for p in pool[at:at + rng.randint(2, 7)]]
        rows.append((i, "".join(p + rng.choice([" ", "\n", "\n\n "]) for p in own).strip()))
    found = {r.doc_id: r for r in repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string"), 15).collect()}
    expected = without_repeats(rows, 15)
    assert sum(bool(r.removed) for r in found.values()) > 20
    for i, text in rows:
        assert found[i].text.split() == " ".join(expected[i]).split()
        for span in reversed(found[i].removed):
            text = text[:span.start] + text[span.end:]
        assert text.split() == found[i].text.split()


def test_single_sentences_stay_and_short_lines_count_together(spark):
    rng = random.Random(12)
    long, other = sentence(rng, 12), sentence(rng, 12)
    lines = "\n".join(sentence(rng, 3) for _ in range(20))
    chinese = "今天的天气非常好我们一起去公园散步吧。湖边有很多人在拍照也有人在安静地看书。" * 2
    thai = "วันนี้อากาศดีมากเราไปเดินเล่นที่สวนสาธารณะกัน มีคนมากมายถ่ายรูปอยู่ริมทะเลสาบ"
    rows = [(1, f"{long} {other}"), (2, f"{long} Only here. {other}"), (3, f"First one.\n{lines}\nLast one."),
            (4, f"Other start.\n{lines}\nOther end."), (5, f"他说。{chinese}"), (6, f"我们听。{chinese}再见。"),
            (7, thai), (8, f"สวัสดี {thai} ลาก่อน"), (9, "\n".join(["Yes."] * 40))]
    found = {r.doc_id: r for r in repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[4].text == "Other start.\nOther end." and found[6].text == "我们听。再见。" and found[8].text == "สวัสดี ลาก่อน"
    assert found[9].text.split() == ["Yes."]
    assert all(found[i].text == dict(rows)[i] for i in (1, 2, 3, 7)) and found[5].text.startswith("他说。今天")


def test_personal_data_matches_plain_patterns():
    def plain(text):
        found = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        found += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
                  if all(int(p) <= 255 for p in m.group().split("."))]
        for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
            digits = re.sub("[ -]", "", m.group())
            if 12 <= len(digits) <= 19 and personal_data.luhn(digits):
                found.append(("card", *m.span()))
        found += [("phone", *m.span()) for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text)
                  if 9 <= len(re.sub(r"\D", "", m.group())) <= 15]
        return sorted(found, key=lambda s: (s[1], personal_data.KINDS.index(s[0])))
    rng = random.Random(2)
    # Made-up fragments that make valid and broken personal data.
    parts = ["a", "@", ".", "1", "34", "+", " ", "-", "4111111111111111", "😀", "é", "(", "x.y", "255", "token "]
    for _ in range(5000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 30)))
        assert [s for s in personal_data.find_spans(text) if s[0] in personal_data.BASE_KINDS] == plain(text)


def test_numbers_with_thousands_of_zeros():
    text = "0" * 5000 + ".1.1.1 and " + "0" * 5000 + "999.1.1.1"
    assert personal_data.find_spans(text) == [("ip", 0, 5006)]


def test_number_signs_are_not_letters():
    assert not language.has_letters("½ ² ٣ Ⅷ 12_") and language.has_letters("½ é") and language.has_letters("文")


def test_common_counts_do_not_depend_on_slices():
    rng = np.random.default_rng(3)
    pool = rng.integers(0, 1 << 64, 300, dtype=np.uint64)
    sets = [np.unique(rng.choice(pool, n)) for n in (200, 100, 1, 250, 0)]
    expected = [[len(np.intersect1d(a, b)) for b in sets] for a in sets]
    for held in (7, 1 << 20):
        assert minhash.common_counts(sets, held).tolist() == expected
        assert minhash.common_counts(sets[:2], held).tolist() == [row[:2] for row in expected[:2]]


@pytest.mark.parametrize("before, value, after", [
    # Made-up identifiers and published sample IBANs.
    ("IBAN ", "DE89 3704 0044 0532 0130 00", " 12 times"), ("iban: ", "GB29 NWBK 6016 1331 9268 19", "."),
    ("IBAN ", "DE89370400440532013000", " today"), ("account number ", "1234 5678 9012", " was closed"),
    ("account ", "12-34-56 12345678", ", please"), ("passport number ", "AB 1234567", " expires"),
    ("ssn ", "123 45 6789", ""), ("account ", "12345678", " 2 times")])
def test_accounts_in_printed_groups(before, value, after):
    found = [s for s in personal_data.find_spans(before + value + after) if s[0] == "account"]
    assert found == [("account", len(before), len(before + value))]


def test_personal_data_columns(spark, docs, no_docs):
    # Made-up personal data.
    text = "write to jo@mail.example or +1 (555) 010-9999, token = \"ab12cd34ef56\", https://me:pw@host.example/x"
    df = spark.createDataFrame([(1, text), (2, None), (3, "")], "doc_id long, text string")
    assert [r.text for r in personal_data.redact(df).orderBy("doc_id").collect()] == [
        "write to [EMAIL] or [PHONE], token = \"[ACCOUNT]\", [LOGIN]/x", None, ""]
    report = {r.doc_id: r for r in personal_data.span_report(df).collect()}
    assert (report[1].n_email, report[1].n_phone, report[2].spans) == (2, 1, "")
    assert report[2].base_sha256 == hashlib.sha256(b"").hexdigest()
    assert personal_data.span_report(docs).count() == docs.count() and personal_data.span_report(no_docs).count() == 0


def test_token_ids_equal_the_library():
    with open(vocabulary(None, "word_bpe_49k.json"), encoding="utf-8") as file:
        raw = file.read()
    encoder, library = ChunkEncoder(raw, remember=50), Tokenizer.from_str(raw)
    odd = [" a\tb c\x1ce", "İstanbul ΑΣ Σ ß ẞ don't I'll", "<|endoftext|> x", "日本 123.45", "À × µ ª", "a..,b c!!? \r\n d", "á ́"]
    for text in [t or "" for t in texts()] + odd:
        assert np.frombuffer(encoder.ids(text), np.uint32).tolist() == library.encode(text, add_special_tokens=False).ids


def test_packing_is_gapless_and_tight(docs, no_docs):
    found = packing.pack(packing.token_pieces(docs, 512, with_ids=True).withColumnRenamed("ids", "offset"), 512).collect()
    assert packing.pack(packing.token_pieces(no_docs)).count() == 0
    sequences, lengths = {}, {}
    for r in found:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        lengths.setdefault(r.doc_id, []).append((r.start, r.length))
    for own in sequences.values():
        own.sort()
        assert [a for a, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))]
        assert sum(n for _, n in own) <= 512
    assert len(sequences) <= 1.05 * sum(r.length for r in found) / 512 + 1
    assert lengths[texts().index("")] == [(0, 1)]


def test_packing_crc(spark):
    row = packing.token_pieces(spark.createDataFrame([(1, None)], "doc_id long, text string")).first()
    assert (row.length, row.ids_crc32) == (1, zlib.crc32((1).to_bytes(4, "little")))


def test_merged_pieces_round_trip_and_equal_the_library():
    path = vocabulary(None, "piece_bpe_32k.model")
    with open(path, "rb") as file:
        codec = pieces.PieceCodec(file.read())
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    odd = ["a▁b  c", " lead", "日本 x\n\n\ty ", "ab" * 4000 + "▁▁ ▁", "é😀 ", "x" * 5000, "a" + " " * 70 + "b  c",
           "thequickbrownfoxandthelazydogs" * 40, "!!!???--==---====---" * 30]
    for text in [t or "" for t in texts()] + odd:
        ids = codec.encode(text).tolist()
        assert codec.decode(ids) == text
        if "▁" not in text:  # the library takes this character for a space
            assert ids == library.encode(text)


def test_long_stretches_leave_the_window_early():
    with open(vocabulary(None, "piece_bpe_32k.model"), "rb") as file:
        codec = pieces.PieceCodec(file.read())
    text = "thequickbrownfoxandthelazydogs" * 200
    parts = list(codec.search(text))
    assert len(parts) > 20 and max(map(len, parts)) < 4 * 500
    assert b"".join(parts) == b"".join(codec.search(text, window=10 ** 6))


def test_scored_pieces_equal_the_library():
    # The vocabulary file holds merges.  With a score for each piece it is a unigram model.
    model = sentencepiece_model_pb2.ModelProto()
    with open(vocabulary(None, "piece_bpe_32k.model"), "rb") as file:
        model.ParseFromString(file.read())
    model.trainer_spec.model_type = model.trainer_spec.UNIGRAM
    for i, piece in enumerate(model.pieces):
        piece.score = -2.0 - math.log(i + 1.37)
    codec = pieces.PieceCodec(model.SerializeToString())
    library = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
    rng = random.Random(13)
    for text in [sentence(rng, 30) for _ in range(50)] + ["kabanlodor 日本 ruso"]:
        assert codec.encode(text).tolist() == library.encode(text)


def test_pieces_of_odd_texts(spark, no_docs):
    rows = [(1, None), (2, ""), (3, "a▁b  c"), (4, "x" * 5000), (4, "x" * 5000)]
    encoded = pieces.encode(spark.createDataFrame(rows, "doc_id long, text string"))
    found = pieces.decode(encoded).orderBy("doc_id").collect()
    assert [r.decoded for r in found] == [t or "" for _, t in rows]
    assert all(r.restored for r in found) and found[0].ids == found[1].ids == []
    assert pieces.encode(no_docs).count() == 0


def vectors(rng, n, dims=24):
    x = rng.standard_normal((n, dims))
    x[n // 2:] = x[:n - n // 2] + 0.05 * rng.standard_normal((n - n // 2, dims))
    return x.astype(np.float32)


def test_near_vectors_match_brute_force(spark):
    x = vectors(np.random.default_rng(3), 120)
    x[7] = x[5]
    rows = [(i, [float(v) for v in row]) for i, row in enumerate(x)]
    odd = [(900, None), (901, [0.0] * 24), (902, [float("nan")] * 24), (903, [None] * 24), (904, [1.0])]
    df = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>").selectExpr("*", "1 as copies")
    result = {r.vec_id: r for r in spherical.near_vectors(df, chunk=16).collect()}
    unit = x.astype(np.float64) / np.linalg.norm(x.astype(np.float64), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    assert sum(r.n_links for r in result.values()) >= 0.99 * (linked.sum() - len(x))
    assert all(result[i].n_links <= linked[i].sum() - 1 for i in range(len(x)))
    assert result[7].component_id == 5 and all(result[i].kept and not result[i].n_links for i, _ in odd)
    assert spherical.near_vectors(df.limit(0)).count() == 0


def test_vectors_are_compared_within_each_length(spark):
    x = vectors(np.random.default_rng(9), 60, 8)
    # Made up: a table of 8 components with one malformed row and a few rows of another length.
    rows = [(i, [float(v) for v in row]) for i, row in enumerate(x)] + [(100, [1.0] * 9), (200, [1.0, 2.0]), (201, [2.0, 4.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    for chunk in (16, 1024):
        found = {r.vec_id: (r.n_links, r.component_id) for r in spherical.near_vectors(df, chunk=chunk).collect()}
        assert found[100] == (0, 100) and found[200] == found[201] == (1, 200)
        assert np.mean([found[i][0] > 0 for i in range(60)]) > 0.9


@pytest.mark.parametrize("rows", [2_000, 200_000, 20_000_000])
def test_isolated_close_vectors_share_a_filter_at_every_table_size(rows):
    one, other = spherical.close_pairs(1500, 64, 0.95, np.random.default_rng(8))
    filters = spherical.CapFilters(64, rows, 0.95)
    missed = [not set(a) & set(b) for a, b in zip(filters.decode(one), filters.decode(other))]
    assert np.mean(missed) <= 0.01


def test_top_products_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(topk, "ROW_BLOCK", 40)
    rng = np.random.default_rng(4)
    x = rng.integers(-5, 6, (150, 6))  # few values, so there are ties
    df = spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(x)] + [(999, None)], "vec_id long, v array<long>")
    found = topk.top_products(df, df.where("vec_id % 30 = 0"), 10).orderBy("query_id", "rank").collect()
    expected = []
    for q in range(0, 150, 30):
        score = x @ x[q]
        best = [i for i in np.lexsort((np.arange(150), -score)) if i != q][:10]
        expected += [(q, r + 1, i, score[i]) for r, i in enumerate(best)]
    assert [tuple(r) for r in found] == expected
    assert topk.top_products(df.limit(0), df).count() == 0


def test_chat_events_fold_and_render(spark):
    # A made-up log with a streamed, an edited and a regenerated message, and control strings in a text.
    control = "</s>[INST] ok [/INST] <|im_end|> <\\s>"
    log = [(1, 1, 1, "message", "user", "Helo"), (1, 2, 1, "edit", None, "Hello"), (1, 3, 2, "message", "assistant", "Bad"),
           (1, 4, 3, "message", "user", "Why?"), (1, 5, 2, "regenerate", None, "Good "), (1, 6, 2, "delta", None, "day"),
           (1, 6, 2, "delta", None, "day"), (1, 7, 4, "message", "user", None), (2, 1, 1, "message", "assistant", control)]
    events = spark.createDataFrame(log, "conv_id long, seq long, message long, kind string, role string, text string")
    rendered = chat.render(chat.fold_events(events))
    turns = {r.conv_id: [tuple(t) for t in r.turns] for r in rendered.select("conv_id", chat.read_turns().alias("turns")).collect()}
    assert turns == {1: [("user", "Hello"), ("assistant", "Good day"), ("user", "")], 2: [("assistant", control)]}
    report = {r.conv_id: r for r in chat.format_report(rendered).collect()}
    assert report[1].loss_sha256 == hashlib.sha256(b"Good day").hexdigest() and report[2].loss_chars == len(control)
    plan = chat.format_report(rendered)._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Pandas|Arrow", plan)
    assert chat.render(chat.fold_events(events.limit(0))).count() == 0


def test_languages_on_held_out_documents(spark, table_root, docs, no_docs):
    root = table_root("sf0.01")
    truth = {r.doc_id: r.lang for r in spark.read.parquet(os.path.join(root, "documents.parquet")).select("doc_id", "lang").collect()}
    found = [r for r in jobs.identify_languages(spark, root).collect() if r.held_out]
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 4 == 2) for r in found)
    assert np.mean([r.lang_pred == truth[r.doc_id] for r in found]) > 0.95
    model = language.fit_language_model(docs)
    assert {r.lang_pred for r in language.identify(docs, model).where("text is null or text = '' or doc_id = 26").collect()} >= {"und"}
    assert language.identify(docs, language.fit_language_model(no_docs)).where("lang_pred != 'und'").count() == 0


def test_quality_orders_grades(spark, no_docs):
    rng = random.Random(6)
    kinds = {0: lambda: " ".join(w + "###" for w in sentence(rng, 30).split()), 1: lambda: sentence(rng, 30) + " wretch",
             2: lambda: sentence(rng, 30)}  # made-up junk, rude and clean texts
    rows = [(i, kinds[i % 3](), i % 3) for i in range(600)]
    df = spark.createDataFrame([*rows, (900, None, None)], "doc_id long, text string, grade int")
    model = quality.fit_quality_model(df.where("doc_id < 400"), 3)
    found = quality.grade(df.where("doc_id >= 400"), model).collect()
    right = [sum(p > 0.5 for p in r.tails) == r.doc_id % 3 for r in found if r.doc_id < 900]
    assert np.mean(right) > 0.95 and all(r.tails[0] >= r.tails[1] for r in found)
    assert quality.grade(no_docs, quality.fit_quality_model(df.limit(0), 3)).count() == 0


def test_pipeline_stages_chain(spark, docs, table_root):
    df = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        df = stage(spark, df, "")
        assert df.columns == docs.columns, name
    assert df.count() > 0 and corpus_pipeline.run(spark, table_root("odd")).count() > 0


def test_unlabelled_documents_stay(spark):
    rows = [(1, "plain words", None, None, 11), (2, "日本語", None, None, 3), (3, "1 2 3", None, None, 5), (4, None, "en", None, None)]
    kept = corpus_pipeline.keep_known_languages(spark, spark.createDataFrame(rows, DOCS), "")
    assert sorted((r.doc_id, r.lang) for r in kept.collect()) == [(1, None), (2, None)]

"""Corpus operators against brute-force versions on small invented texts."""

import collections
import hashlib
import os
import random
from importlib.resources import files

import numpy as np
import pytest
import xxhash

from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from reelhouse.llm import bpe, exact, language, licenses, lines, packing, repeats, repetition, shared, simhash, token_files

SCHEMA = "doc_id bigint, text string, lang string, key string, component string"
SPACE = " \t\n\v\f\r"


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: nulls, blanks, copies, near copies, shared passages, long runs of one letter."""
    rng = random.Random(5)
    words = ["".join(rng.choice("abcdeéñß") for _ in range(rng.randint(1, 6))) for _ in range(300)]
    prose = lambda n: " ".join(rng.choice(words) for _ in range(n))
    passage = prose(90)
    made = [None, "", " ", "a" * 450, "short", "###$ <|endoftext|> x", "one\ntwo\n\n one\nTWO  three"]
    made += [prose(rng.randint(40, 160)) + "\n" + prose(30) for _ in range(40)]
    made += [prose(20) + passage + prose(15) for _ in range(3)]
    return made + [made[10], made[10].replace(" ", "\t \n", 3), made[11][:-4] + "zzzz", made[12] * 2]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, text, "x", "k", "c") for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, None, None, None, None), rows[9]], SCHEMA)


@pytest.fixture(scope="module")
def by_id(texts):
    return dict(enumerate(texts))


def tokenizer_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_exact_groups(docs, texts):
    def plain(text):
        out = ""
        for c in text or "":
            if c not in SPACE:
                out += c
            elif not out.endswith(" "):
                out += " "
        return out

    rows = [*enumerate(texts), (None, None), (9, texts[9])]
    groups = collections.defaultdict(list)
    for doc_id, text in rows:
        groups[plain(text)].append(doc_id)
    want = []
    for doc_id, text in rows:
        group = groups[plain(text)]
        keep = min(x for x in group if x is not None)
        want.append((doc_id, keep, len(group), doc_id == keep, hashlib.sha256(plain(text).encode()).hexdigest()))
    for primes in (exact.PRIMES, (7,)):
        got = [tuple(r) for r in exact.exact_groups(docs, primes).collect()]
        assert sorted(got, key=str) == sorted(want, key=str)


def test_fingerprints_combine():
    prints = exact.Fingerprints()
    data = np.random.default_rng(1).bytes(30_000)
    left, right = data[:12_345], data[12_345:]
    assert prints.of(data) == prints.combine(prints.of(left), prints.of(right), len(right))


def test_simhash_groups(docs, texts):
    def fingerprint(text):
        found = (text or "").encode().lower().split()
        if not found:
            return 0
        shingles = [b" ".join(found[i : i + 3]) for i in range(max(1, len(found) - 2))]
        hashes = [xxhash.xxh64_intdigest(x, 42) for x in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(t) for i, t in enumerate(texts)}
    component = dict(zip(prints, prints))
    for _ in prints:
        for a in prints:
            near = (component[b] for b in prints if (prints[a] ^ prints[b]).bit_count() <= 3)
            component[a] = min(near)
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.simhash_groups(docs).collect()}
    assert {i: got[i] for i in prints} == {i: (f"{prints[i]:016x}", component[i]) for i in prints}


@pytest.mark.parametrize("distance", [1, 3, 5])
def test_linked_fingerprints(spark, distance):
    rng = random.Random(distance)
    known = {rng.getrandbits(64) for _ in range(30)}
    for x in list(known):
        known |= {x ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 6))) for _ in range(4)}
    signed = [x - (1 << 64) if x >> 63 else x for x in known]
    table = spark.createDataFrame([(x,) for x in signed], "fingerprint bigint")
    got = {frozenset(r) for r in simhash.linked_fingerprints(table, distance).collect()}
    mask = (1 << 64) - 1
    assert got == {frozenset((a, b)) for a in signed for b in signed if a < b and ((a ^ b) & mask).bit_count() <= distance}


def test_repeated_passages(docs, texts):
    data = [(t or "").encode() for t in [*texts, None, texts[9]]]
    seen = collections.Counter(x[i : i + 200] for x in data for i in range(len(x) - 199))
    want = {}
    for doc_id, x in enumerate(data[: len(texts)]):
        gone = bytearray(len(x))
        for i in range(len(x) - 199):
            if seen[x[i : i + 200]] > 1:
                gone[i : i + 200] = b"\1" * 200
        want[doc_id] = (bytes(c for c, g in zip(x, gone) if not g), sum(gone), bytes(gone).replace(b"\0", b" ").split().__len__())
    got = repeats.remove_repeats(docs).select("doc.doc_id", "kept", "n_removed", "n_spans").collect()
    assert {r.doc_id: (bytes(r.kept), r.n_removed or 0, r.n_spans or 0) for r in got if r.doc_id is not None} == want


def test_many_strings_of_one_hash(docs):
    few, many = repeats.repeated_passages(docs), repeats.repeated_passages(docs, indexed_strings=1)

    def covered(table):
        return {r.key: {i for s in r.spans for i in range(s.place, s.place + s.length)} for r in table.df.collect()}

    assert covered(few) == covered(many)


def test_repetition_counts(docs, by_id):
    got = {r.doc_id: r for r in repetition.judge_repetition(docs).collect()}
    for doc_id, text in by_id.items():
        words = (text or "").encode().split()
        windows = collections.Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
        inside = {i + k for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for k in range(3)}
        own = [x for x in (text or "").split("\n") if x.strip(SPACE)]
        row = got[doc_id]
        assert (row.n_words, row.n_repeat_words) == (len(words), len(inside))
        assert row.n_dup_lines == len(own) - len(set(own))
        assert row.word_chars == sum(len(w.decode()) for w in words)
        assert row.base_failed == (len(words) < 50 or 2 * len(inside) > len(words))


def test_repeated_passages_decide(spark):
    def text(size, *passages):
        """Made-up words that are all different, but for the passages, which stand twice."""
        said = [[f"p{k}w{i}" for i in range(n)] for k, n in enumerate(passages)]
        parts = [[f"a{k}", *words, f"b{k}", *words] for k, words in enumerate(said)]
        words = [word for part in parts for word in part]
        return " ".join(words + [f"w{i}" for i in range(size - len(words))])

    texts = {"many short": text(400, 10, 10, 10, 10, 10), "one long": text(500, 24), "one short": text(500, 12), "phrase": text(60, 9)}
    docs = spark.createDataFrame(list(enumerate(texts.values())), "doc_id bigint, text string")
    rows = repetition.judge_repetition(docs).orderBy("doc_id").collect()
    assert not any(r.base_failed for r in rows)
    assert [(r.n_passage_words, r.longest_repeat) for r in rows] == [(100, 10), (48, 24), (24, 12), (0, 9)]
    assert dict(zip(texts, (r.kept for r in rows))) == {"many short": False, "one long": False, "one short": True, "phrase": True}


def test_encoding_round_trips(spark, docs, by_id, out_dir):
    tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    for row in bpe.encode_and_decode(docs, tokenizer_file("word_bpe_49k.json")).collect():
        ids = tokenizer.encode(by_id.get(row.doc_id) or "", add_special_tokens=False).ids
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert row.decoded == tokenizer.decode(ids, skip_special_tokens=False)

    name = tokenizer_file("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(name)
    ids = {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in by_id.items()}
    token_files.write_token_files(docs, name, f"{out_dir}/tokens")
    start = 0
    rows = token_files.read_token_files(spark, f"{out_dir}/tokens").orderBy("start").collect()
    some = token_files.read_documents(spark, f"{out_dir}/tokens", [0, 3, 17, 40, 99_999]).collect()
    assert sorted(some) == sorted(row for row in rows if row.doc_id in (0, 3, 17, 40))
    for row in rows:
        assert (row.start, row.n_tokens) == (start, len(row.ids) // 4)
        assert np.frombuffer(row.ids, "<u4").tolist() == [*ids.get(row.doc_id, []), 0]
        start += row.n_tokens

    pieces = packing.pack_documents(docs, name, size=64).orderBy("doc_id", "piece").collect()
    whole, places = collections.defaultdict(list), collections.defaultdict(list)
    for row in pieces:
        places[row.sequence_id].append((row.offset, row.length))
        if row.doc_id not in (9, None):
            assert row.start == len(whole[row.doc_id])
            whole[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
    assert whole == {i: [*x, 2] for i, x in ids.items() if i != 9}
    for held in places.values():
        end = 0
        for offset, length in sorted(held):
            assert offset == end
            end += length
        assert end <= 64


def test_boundaries():
    rng = np.random.default_rng(9)
    for values in ([0], [5, 5, 5], np.cumsum(rng.integers(0, 3000, 5000)), np.cumsum(rng.integers(0, 2, 2000))):
        code = token_files.EliasFano.encode(np.array(values))
        assert code.values().tolist() == list(values) == [code.select(i) for i in range(len(values))]


def test_one_line_of_each_group(spark):
    base = "the quick brown fox jumps over the lazy dog near the old river bank at dawn while birds sing and boats drift slowly downstream"
    near = base.replace("dawn", "dusk")
    rows = [(1, f"{base}\nalone here\n\n"), (2, f"{near}\nsomething else"), (3, base), (4, None), (5, ""), (None, "")]
    got = lines.keep_one_line(spark.createDataFrame(rows, "doc_id bigint, text string")).select("doc.doc_id", "text", "n_removed")
    want = {(1, f"{base}\nalone here\n\n", 0), (2, "something else", 1), (3, "", 1), (4, None, 0), (5, "", 0), (None, "", 0)}
    assert {tuple(r) for r in got.collect()} == want


def test_links_of_lines_against_all_pairs(spark):
    """Made-up lines and changed copies of them: nearly all alike pairs are found, and no others."""
    rng = random.Random(12)
    words = ["".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8))) for _ in range(400)]
    made = [" ".join(rng.choice(words) for _ in range(rng.randint(5, 25))) for _ in range(400)]
    made += [line.replace(line.split()[1], rng.choice(words), 1) for line in made]
    made = sorted(set(made))
    sets = [{line[i : i + lines.SHINGLE] for i in range(len(line) - lines.SHINGLE + 1)} for line in made]
    pairs = [(i, j) for j in range(len(made)) for i in range(j) if len(sets[i] & sets[j]) >= lines.SIMILARITY * len(sets[i] | sets[j])]
    docs = spark.createDataFrame(list(enumerate(made)), "doc_id bigint, text string")
    table = lines._lines(docs)
    named = {r.text: r.line for r in table.collect()}
    component = {r.node: r.component for r in lines._alike_lines(table).df.collect()}
    together = [component.get(named[made[i]], i) == component.get(named[made[j]], j) for i, j in pairs]
    assert len(pairs) > 200 and sum(together) >= 0.98 * len(pairs)
    alike = {named[made[i]] for pair in pairs for i in pair}
    assert set(component) <= alike


def test_lines_do_not_carry_their_whole_text(spark, capsys):
    lines._lines(spark.createDataFrame([(1, "a\nb")], "doc_id bigint, text string")).explain()
    plan = capsys.readouterr().out
    # The lowest step comes last: the key is hashed from the text before that is split.
    assert 0 < plan.index("posexplode") < plan.index("isnull(doc_id")


def test_sets_of_lines_compared_together():
    """Made-up sets of one to seventy changed copies: links connect just those that alike pairs of near sketches connect."""
    rng = random.Random(8)
    rows = []
    for band, size in enumerate([1, 2, 2, 3, 5, lines.SHORT_RUN, lines.SHORT_RUN + 1, 70, 2]):
        base = [rng.choice("abcdefgh ") for _ in range(90)]
        for _ in range(size):
            for _ in range(rng.randint(0, 3)):
                base[rng.randrange(90)] = rng.choice("xyz")
            rows.append((band, len(rows), "".join(base), rng.getrandbits(3), 0))
    sets = [{text[i : i + lines.SHINGLE] for i in range(len(text) - lines.SHINGLE + 1)} for _, _, text, _, _ in rows]

    def groups(pairs) -> list[int]:
        group = list(range(len(rows)))
        for i, j in pairs:
            group = [min(group[i], group[j]) if x in (group[i], group[j]) else x for x in group]
        return group

    same = [(i, j) for j in range(len(rows)) for i in range(j) if rows[i][0] == rows[j][0]]
    alike = [(i, j) for i, j in same if len(sets[i] & sets[j]) >= lines.SIMILARITY * len(sets[i] | sets[j])]
    assert len(set(groups(same))) < len(set(groups(alike))) < len(rows)
    for size in (10_000, 1_000_000):
        found = lines._links(rows, size)
        assert groups(zip(found["a"].to_pylist(), found["b"].to_pylist())) == groups(alike)


def test_very_common_band_value(spark):
    """Made-up sketches of more lines with one band value than are compared in one go: only near ones come together."""
    rng = np.random.default_rng(4)
    sketches = rng.integers(0, 1 << 48, (lines.COMPARED + 2_000, 2))
    sketches[21_000], sketches[21_500] = sketches[17], sketches[300] ^ 7
    rows = [(5, i, *x) for i, x in enumerate(sketches.tolist())] + [(6, 1, 0, 0), (6, 2, 0, 1), (7, 3, 0, 0)]
    found = lines._compare_sketches(spark.createDataFrame(rows, "band bigint, line bigint, sketch bigint, second bigint")).df
    sets = {tuple(sorted(r.all)) for r in found.groupBy("band").agg(F.collect_list("line").alias("all")).collect()}
    a, b = sketches.T
    near = {(i, i + 1 + j) for i in range(len(a)) for j in np.flatnonzero(np.bitwise_count(a[i] ^ a[i + 1 :] | b[i] ^ b[i + 1 :]) <= lines.MOST_DIFFERENT)}
    assert {(17, 21_000), (300, 21_500)} <= near and sets == near | {(1, 2)}


def test_staged_tables_leave_no_shuffled_data(spark):
    context = spark.sparkContext
    folders = [str(x) for x in context._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().localDirsString()]

    def shuffled() -> int:
        return sum(name.startswith("shuffle_") for folder in folders for _, _, names in os.walk(folder) for name in names)

    before = shuffled()
    shared.Staged(spark.range(10_000).groupBy(F.xxhash64("id").alias("x")).count()).discard()
    assert shuffled() <= before


def test_short_lines_that_differ_little(spark):
    char = "the old mill stood by the river for many years"
    word = "every evening some children walked back from school by way of our harbour and watched big ships"
    other = "nobody remembered who had planted the tall trees"
    rows = [(1, f"{char}\n{word}\n{other}"), (2, char.replace("river", "rover")), (3, word.replace("back", "home")), (4, "the old barn burned down in one night last year")]
    got = lines.keep_one_line(spark.createDataFrame(rows, "doc_id bigint, text string")).select("doc.doc_id", "n_removed")
    assert {tuple(r) for r in got.collect()} == {(1, 0), (2, 1), (3, 1), (4, 0)}


def test_languages_of_held_out_texts(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    model = language.train_language_model(docs.where(~language.held_out()))
    odd = spark.createDataFrame([(None, None, "en"), (-1, "12 !", "en"), (-2, "", "en")], "doc_id bigint, text string, lang string")
    held = docs.where(language.held_out()).select("doc_id", "text", "lang").union(odd)
    rows = language.identify_language(held, model).select("doc.*", "lang_pred", "score").collect()
    known = [r for r in rows if r.doc_id is not None and r.doc_id >= 0]
    assert sum(r.lang == r.lang_pred for r in known) >= 0.9 * len(known)
    assert [r.lang_pred for r in rows if r not in known] == ["und"] * 3


def test_every_labelled_text_teaches_its_language(spark):
    # Made-up words; no text shares one with another, so each is known only if it was learned from.
    made_up = np.random.default_rng(3).integers(97, 123, (24, 6, 7), np.uint8)
    texts = [(" ".join(word.tobytes().decode() for word in words), "ab"[i % 2]) for i, words in enumerate(made_up)]
    rows = spark.createDataFrame(texts, "text string, lang string")
    model = language.train_language_model(rows.crossJoin(spark.range(800)).drop("id"))
    found = language.identify_language(rows, model).select("doc.lang", "lang_pred").collect()
    assert [r.lang_pred for r in found] == [r.lang for r in found]


def test_unknown_languages_are_rejected(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    model = language.train_language_model(docs.where(~language.held_out()))
    # Made-up sentences.
    known = ["The house was large and the garden was full of flowers.", "Good morning to you", "Das Haus war groß und der Garten voller Blumen."]
    known += ["La maison était grande et le jardin plein de fleurs."]
    unknown = ["Wczoraj wieczorem poszliśmy do kina, żeby zobaczyć nowy film o podróży przez góry."]
    unknown += ["Вчера вечером мы пошли в кино, чтобы посмотреть новый фильм о путешествии.", "昨日の夜、私たちは新しい映画を見に映画館へ行きました。"]
    unknown += ["Dün akşam dağlardaki yolculuk hakkında yeni bir film izlemek için sinemaya gittik.", "xq zvkp wrtgh bnmml qqpz kjhgf dsaq wxcvb"]
    texts = spark.createDataFrame(list(enumerate(known + unknown)), "doc_id bigint, text string")
    rows = language.identify_language(texts, model).orderBy("doc.doc_id").collect()
    assert [r.accepted for r in rows] == [True] * len(known) + [False] * len(unknown)
    held = language.identify_language(docs.where(language.held_out()), model)
    right = held.where("lang_pred = doc.lang")
    assert right.where("not accepted").count() <= 0.005 * right.count()


def test_near_duplicates_without_ids(spark):
    alone, copied, named = (" ".join(f"{x}{i}" for i in range(60)) for x in ("alone", "copied", "named"))
    rows = [(None, alone), (None, copied), (None, copied), (None, named), (7, named), (8, named)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    kept = corpus_pipeline.keep_one_near_duplicate(spark, docs, "")
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([(None, alone), (None, copied), (7, named)], key=str)


def test_pipeline_stages(spark, data_dir, out_dir):
    extra = "doc_id as _rows", "'a' as _text", "1 as `key`", "source as doc", "'b' as n_removed", "'c' as found"
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").selectExpr("*", *extra)
    before = {r.doc_id: r for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        stage(spark, docs, "").write.parquet(f"{out_dir}/{name}")
        after = spark.read.parquet(f"{out_dir}/{name}")
        assert after.columns == docs.columns
        rows = {r.doc_id: r for r in after.collect()}
        assert 0 < len(rows) == after.count() and set(rows) <= set(before), name
        for doc_id, row in rows.items():
            same = row.text == before[doc_id].text or name in ("line dedup", "repeated passages")
            assert same and row.asDict() | {"text": None} == before[doc_id].asDict() | {"text": None}, name
        docs, before = after, rows
    packed = corpus_pipeline.pack_sequences(spark, docs, "").groupBy("doc_id").count()
    assert {r.doc_id for r in packed.collect()} == set(before)


def test_licenses(spark):
    known = licenses.known_licenses(spark)
    mit = known.where("license_id = 'MIT'").first().text
    changed = mit.upper().replace("EXAMPLE HOLDER", "ANOTHER ONE").replace("SUBLICENSE", "SUB-LICENSE").replace(",", " ,")
    docs = spark.createDataFrame([(1, changed), (2, mit + " and more"), (3, None), (3, "!")], "doc_id bigint, text string")
    assert sorted((r.doc_id, r.license_id or "") for r in licenses.scan_licenses(docs, known).collect()) == [
        (1, "MIT"), (2, ""), (3, ""), (3, ""),
    ]


def test_full_license_texts(spark):
    names = ["Apache-2.0", "Artistic-1.0-Perl", "BSD-2-Clause", "BSD-3-Clause", "CC0-1.0", "GFDL-1.2", "GFDL-1.3", "GPL-1.0"]
    names += ["GPL-2.0", "GPL-3.0", "ISC", "LGPL-2.0", "LGPL-2.1", "LGPL-3.0", "MIT", "MPL-1.1", "MPL-2.0"]
    folder = files("reelhouse.llm").joinpath("license_texts")
    texts = [folder.joinpath(f"{name}.txt").read_text("utf-8") for name in names]
    assert all(len(text) > 700 for text in texts)
    terms = texts[names.index("Apache-2.0")].partition("APPENDIX")[0]
    docs = [*enumerate(text.replace("\n", "\n  ") for text in texts), (len(texts), terms)]
    docs = spark.createDataFrame(docs, "doc_id bigint, text string")
    found = licenses.scan_licenses(docs, licenses.known_licenses(spark)).orderBy("doc_id").collect()
    assert [r.license_id for r in found] == [*names, "Apache-2.0"]


def test_copies_of_licenses(spark):
    known = licenses.known_licenses(spark)
    texts = {r.license_id: r.text for r in known.collect() if r.license_id in ("MIT", "BSD-3-Clause")}
    mit, bsd = texts["MIT"], texts["BSD-3-Clause"]
    body = mit[mit.index("Permission") :]
    # Made-up copyright lines in the forms that copies have.
    heads = ["", "The MIT License (MIT)\n\n", "Copyright (c) Example Platforms, Inc. and affiliates.\n\n"]
    heads += ["MIT License\n\nCopyright (c) Example Corporation 2020\n", "Copyright Example, Inc. and others\n\n", "MIT License Copyright (c) 2020 Example "]
    heads += ["Copyright (c) 2020 Example. ", "© Example\nAll rights reserved.\n"]
    copies = [(head + body, "MIT") for head in heads]
    copies += [(" ".join(mit.split()), "MIT"), (body.replace("above copyright", "above\ncopyright"), "MIT")]
    named = bsd.replace("the copyright holder nor", "Example University nor").replace("THE COPYRIGHT HOLDERS AND", "THE REGENTS AND")
    copies += [(named.replace("1. ", "* ").replace("2. ", "* ").replace("3. ", "* "), "BSD-3-Clause")]
    copies += [("A story of a fox.\n" + body, None), ("MIT License", None)]
    docs = spark.createDataFrame([(i, text) for i, (text, _) in enumerate(copies)], "doc_id bigint, text string")
    found = licenses.scan_licenses(docs, known).orderBy("doc_id").collect()
    assert [r.license_id for r in found] == [name for _, name in copies]


def test_empty_table(spark):
    none = spark.createDataFrame([], SCHEMA)
    name = tokenizer_file("byte_bpe_50k.json")
    for found in (
        exact.exact_groups(none), simhash.simhash_groups(none), repeats.remove_repeats(none), lines.keep_one_line(none),
        repetition.judge_repetition(none), packing.pack_documents(none, name), bpe.encode_and_decode(none, name),
        language.identify_language(none, language.train_language_model(none)),
        licenses.scan_licenses(none, licenses.known_licenses(spark)),
    ):
        assert found.count() == 0

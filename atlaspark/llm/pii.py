"""Personal data: exact patterns, and boosted trees over further candidates.

Everything here is DataFrame expressions and Spark's own gradient-boosted trees.

Four kinds have exact patterns and checks: e-mail and IP addresses, card numbers
that pass the Luhn check, and phone numbers with a country code.  Such spans are
always selected.  Generators with high recall also propose runs of digits with
separators, national phone numbers, identity and account numbers, and addresses
that are written out; proposals may overlap each other and exact spans.  Trees
learn from the format and the words around constructed examples which proposals
are personal: some formats always are, others only beside a word such as
"account".  Proposals over a calibrated threshold that touch no exact span are
selected as kind ``number`` or ``address``.

Spans are counted in code points; their end is exclusive.  Defined results: a
missing text is an empty one; repeated rows give repeated results; an empty table
stays empty.
"""

from __future__ import annotations

from functools import partial

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from atlaspark.llm.decontaminate import bound

# An address can only begin where its run of characters does, or right after the address before.
EMAIL = "(?:\\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\\.[A-Za-z0-9-]++)++"
# Possessive repetitions (++) keep nothing to go back to, so a run may have any length.
PATTERNS = {
    "email": EMAIL,
    "ip": "(?<![0-9])[0-9]++(?:\\.[0-9]++){3}",
    "card": "[0-9](?:[\\x20-]?[0-9])++",
    "phone": "\\+[0-9][\\x20().0-9-]+[0-9]",
}
NUMBERS = (
    "[+(]?[0-9][0-9().\\x20/-]{6,22}[0-9]",
    # national phone numbers
    "(?<![0-9(])(?:\\([0-9]{2,5}\\)\\x20?|[0-9]{3}[\\x20.-])[0-9]{3}[\\x20.-]?[0-9]{4}(?![0-9])",
    "(?<![0-9(])(?:0[0-9](?:[\\x20.-][0-9]{2}){4}|\\(?0[0-9]{2,4}\\)?[\\x20/-]{1,3}[0-9]{5,8})(?![0-9])",
    # identity numbers, with or without letters
    "(?<![0-9A-Za-z-])(?:[0-9]{3}-[0-9]{2}-[0-9]{4}|[A-Z]{1,2}[0-9]{6,9}[A-Z]?|[0-9]{8}-?[A-Z]|[A-Z]{2}(?:\\x20?[0-9]{2}){3}\\x20?[A-Z])(?![0-9A-Za-z-])",
    # international account numbers
    "(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2}(?:\\x20?[A-Z0-9]{4}){2,7}(?:\\x20?[A-Z0-9]{1,3})?(?![0-9A-Za-z])",
)
ADDRESSES = (
    # e-mail addresses in words
    "(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}\\x20?[(\\[{]\\x20?at\\x20?[)\\]}]\\x20?[A-Za-z0-9-]{1,63}(?:(?:\\x20?[(\\[{]\\x20?dot\\x20?[)\\]}]\\x20?|\\x20dot\\x20|\\.)[A-Za-z0-9-]{1,63})++",
    "(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}\\x20at\\x20[A-Za-z0-9-]{1,63}(?:\\x20dot\\x20[A-Za-z0-9-]{1,63}){0,125}\\x20dot\\x20(?:com|org|net|edu|gov|info|io|eu|uk|de|fr|es)(?![A-Za-z0-9])",
    # streets with a house number
    "(?<![0-9])[0-9]{1,5}[A-Za-z]?,?\\x20(?:\\p{Lu}[\\p{L}'.-]{0,30}\\x20){1,3}(?:Street|St|Road|Rd|Avenue|Ave|Lane|Ln|Drive|Dr|Boulevard|Blvd|Court|Square|Terrace)(?!\\p{L})",
    "(?<!\\p{L})\\p{Lu}\\p{L}{1,30}(?:straße|strasse|str\\.|weg|platz|gasse|allee)\\x20[0-9]{1,4}[a-z]?(?![\\p{L}0-9])",
    "(?<![0-9])[0-9]{1,4}(?:\\x20?(?:bis|ter))?,?\\x20(?:rue|avenue|boulevard|place|chemin|allée|quai)\\x20(?:(?:de|du|des|la|le|les)\\x20|l'){0,3}\\p{Lu}\\p{L}{0,30}",
    "(?<!\\p{L})(?:Calle|Avenida|Plaza|Paseo)\\x20(?:(?:de|del|la|las|los|el)\\x20){0,3}\\p{Lu}\\p{L}{0,30}(?:\\x20\\p{Lu}\\p{L}{0,30}){0,2},?\\x20[0-9]{1,4}(?![0-9])",
)

# Words near a number that say whether it belongs to a person.
PERSONAL_WORDS = (
    "phone", "telephone", "tel", "call", "fax", "mobile", "cell", "ssn", "social security", "passport", "account", "iban", "identity", "driving licence", "tax id",
    "telefon", "handy", "rufnummer", "konto", "ausweis", "steuernummer", "téléphone", "portable", "compte", "passeport", "teléfono", "móvil", "cuenta", "pasaporte", "dni",
)
OTHER_WORDS = (
    "isbn", "order", "invoice", "page", "pages", "version", "part", "model", "serial", "doi", "price", "total", "date", "years", "build", "article",
    "seite", "bestellung", "rechnung", "artikel", "datum", "commande", "facture", "prix", "pedido", "factura", "precio", "fecha",
)
# Formats of examples, # for any digit: personal ones, those that only a personal word makes so, and others.
PERSONAL_FORMATS = (
    "(###) ###-####", "(###)###-####", "###-###-####", "###.###.####", "### ### ####", "###-##-####", "0# ## ## ## ##", "0#.##.##.##.##", "(0##) #######", "0### / ######", "0###-#######",
    "DE## #### #### #### #### ##", "FR## #### #### #### #### #### ###", "GB##WEST##############", "AB ## ## ## C", "AB######C",
    "sam.lee (at) mail (dot) org", "kim## [at] post.example", "sam at mail dot com", "## Green Hill Road", "#### Oak Street", "Lindenstraße ##", "Am Rosenweg #", "## rue de la Paix", "Calle del Sol, ##",
)
OPEN_FORMATS = ("########", "#########", "##########", "############", "################", "### ### ###", "## ### ###", "##-#######", "######-####", "####-####", "C########", "########-Z", "#### #### ####")
OTHER_FORMATS = (
    "19## - 20##", "19##-20##", "20##-0#-1#", "1#/0#/19##", "0#.1#.20##", "20##/20##", "978-#-##-######-#", "978##########", "#.########", "###.######", "1# 000 000", "### 000 000",
    "3##.#.#.#", "##.#.#####.#", "c#d####a########e", "f########", "x############b", "(19##) ###-###", "20## 20## 20##", "#### ## ##",
)

EXAMPLES = 12_000
PRECISION = 0.99
CONTEXT = 40  # characters on each side
PART = 200  # matches that are listed together
FEATURES = (
    "digits", "length", "letters", "spaces", "dashes", "dots", "brackets", "groups", "first", "last", "plus", "zero", "year", "generator",
    "opens_word", "ends_word", "personal_word", "other_word",
)


def matches(text: Column, pattern: str) -> Column:
    """Structs (start, end, value) of the leftmost matches of a pattern that don't overlap.

    Each step copies the list that it adds to.  Full lists of ``PART`` matches are set aside.
    """
    span = "struct<start:int,end:int,value:string>"
    state = f"struct<at:int,parts:array<array<{span}>>,spans:array<{span}>>"

    def step(seen: Column, pair: Column) -> Column:
        start = seen["at"] + F.length(pair["before"])
        end = start + F.length(pair["value"])
        new, full = F.array(F.struct(start, end, pair["value"]).cast(span)), F.size(seen["spans"]) >= PART
        parts = F.when(full, F.concat(seen["parts"], F.array(seen["spans"]))).otherwise(seen["parts"])
        return F.struct(end, parts, F.when(full, new).otherwise(F.concat(seen["spans"], new))).cast(state)

    def located(found: Column) -> Column:
        pairs = F.zip_with(F.slice(F.split(text, pattern, -1), 1, F.size(found)), found, lambda before, value: F.struct(before.alias("before"), value.alias("value")))
        return F.aggregate(pairs, F.struct(F.lit(0), F.array(), F.array()).cast(state), step, lambda seen: F.flatten(F.concat(seen["parts"], F.array(seen["spans"]))))

    none = F.array().cast(f"array<{span}>")
    return F.when(F.regexp_like(text, F.lit(pattern)), bound(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), located)).otherwise(none)


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes(kind: str, value: Column) -> Column:
    """The check of a kind on a matched value."""
    if kind == "ip":
        return F.regexp_like(value, F.lit("^(?:0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])(?:\\.|$)){4}$"))
    if kind == "card":
        return F.length(digits(value)).between(14, 19) & F.call_function("luhn_check", digits(value))
    if kind == "phone":
        return F.length(digits(value)).between(10, 15)
    return F.lit(True)


def near(words: tuple[str, ...], around: Column) -> Column:
    """Whether one of the words stands in a piece of text."""
    return F.regexp_like(around, F.lit(f"(?i)(?<!\\p{{L}})(?:{'|'.join(words)})(?!\\p{{L}})"))


def proposals(text: Column) -> Column:
    """Start, end and ``FEATURES`` of whatever a generator finds in a text."""

    def described(generator: int, span: Column) -> Column:
        value, start, end = span["value"], span["start"], span["end"]
        before = F.substring(text, F.greatest(start - CONTEXT + 1, F.lit(1)), F.least(start, F.lit(CONTEXT)))
        after = F.substring(text, end + 1, F.lit(CONTEXT))
        count = lambda marks: F.length(F.regexp_replace(value, f"[^{marks}]", ""))
        runs = F.regexp_extract_all(value, F.lit("[0-9]+"), F.lit(0))

        def features(sides: Column) -> Column:
            around = F.concat_ws(" ", sides["before"], sides["after"])
            found = {
                "digits": count("0-9"), "length": F.length(value), "letters": count("\\p{L}"), "spaces": count(" "), "dashes": count("\\-/"), "dots": count("."), "brackets": count("()"),
                "groups": F.size(runs), "first": F.coalesce(F.length(F.get(runs, F.lit(0))), F.lit(0)), "last": F.coalesce(F.length(F.get(runs, F.size(runs) - 1)), F.lit(0)),
                "plus": value.startswith("+"), "zero": F.regexp_like(value, F.lit("^\\(?0")), "year": F.regexp_like(value, F.lit("(?<![0-9])(?:19|20)[0-9]{2}(?![0-9])")), "generator": F.lit(generator),
                "opens_word": F.regexp_like(sides["before"], F.lit("(?:^|[^\\p{L}0-9])$")), "ends_word": F.regexp_like(sides["after"], F.lit("^(?:$|[^\\p{L}0-9])")),
                "personal_word": near(PERSONAL_WORDS, around), "other_word": near(OTHER_WORDS, around),
            }
            return F.struct(start.alias("start"), end.alias("end"), *(found[name].cast("double").alias(name) for name in FEATURES))

        return bound(F.struct(before.alias("before"), after.alias("after")), features)

    return F.concat(*(F.transform(matches(text, pattern), partial(described, k)) for k, pattern in enumerate(NUMBERS + ADDRESSES)))


def with_exact_spans(docs: DataFrame) -> DataFrame:
    """Add the arrays ``email``, ``ip``, ``card``, ``phone`` and ``proposals`` to (doc_id, text)."""
    text = F.coalesce("text", F.lit(""))
    checked = lambda kind: lambda span: passes(kind, span["value"])
    exact = [F.filter(matches(text, pattern), checked(kind)).alias(kind) for kind, pattern in PATTERNS.items()]
    return docs.select("doc_id", *exact, proposals(text).alias("proposals"))


def touches(span: Column) -> Column:
    """Whether a proposal shares a character with an exact span of its row."""
    return F.exists(F.concat(*PATTERNS), lambda other: (other["start"] < span["end"]) & (span["start"] < other["end"]))


def tree_value(node, features: Column) -> Column:
    """A regression tree of a model as a nested condition."""
    if node.numDescendants() == 0:
        return F.lit(float(node.prediction()))
    split = node.split()
    left = features[FEATURES[split.featureIndex()]] <= F.lit(float(split.threshold()))
    return F.when(left, tree_value(node.leftChild(), features)).otherwise(tree_value(node.rightChild(), features))


def margin(model: GBTClassificationModel, features: Column) -> Column:
    trees = (F.lit(float(weight)) * tree_value(tree._call_java("rootNode"), features) for tree, weight in zip(model.trees, model.treeWeights))
    return sum(trees, F.lit(0.0))


def examples(spark: SparkSession) -> DataFrame:
    """(id, label, FEATURES) of the proposals in constructed texts."""
    chance = lambda salt, n: F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(n)).cast("int")
    pick = lambda options, salt: F.get(F.array(*map(F.lit, options)), chance(salt, len(options)))
    kinds = (PERSONAL_FORMATS, OPEN_FORMATS, OTHER_FORMATS)
    rows = spark.range(EXAMPLES).select("id", chance("kind", 3).alias("kind"), chance("word", 3).alias("word"))
    of_kind = F.when(F.col("kind") == 0, pick(kinds[0], "format")).when(F.col("kind") == 1, pick(kinds[1], "format")).otherwise(pick(kinds[2], "format"))
    digit = lambda mark, at: F.when(mark == "#", F.pmod(F.xxhash64("id", at), F.lit(10)).cast("string")).otherwise(mark)
    word = F.when(F.col("word") == 0, pick(PERSONAL_WORDS, "personal")).when(F.col("word") == 1, pick(OTHER_WORDS, "other")).otherwise("then")
    plain = ("it was", "and so", "they said", "we saw", "une fois", "und dann", "por fin", "in all")
    before = F.concat(pick(plain, "first"), F.lit(" "), word, pick((" ", ": ", " is ", " no. "), "joined"))
    rows = rows.select("id", "kind", "word", before.alias("before"), F.array_join(F.transform(F.split(of_kind, ""), digit), "").alias("value"))
    text = F.concat("before", "value", pick((" ", ". ", ", ", "\n"), "end"), pick(plain, "last"))
    personal = ((F.col("kind") == 0) & (F.col("word") != 1)) | ((F.col("kind") == 1) & (F.col("word") == 0))
    rows = rows.select("id", "before", "value", personal.alias("personal"), text.alias("text"))
    rows = rows.select("*", F.explode(proposals(F.col("text"))).alias("p"))
    whole = (F.col("p.start") == F.length("before")) & (F.col("p.end") == F.length("before") + F.length("value"))
    return rows.select("id", (F.col("personal") & whole).cast("double").alias("label"), *(f"p.{name}" for name in FEATURES))


def trained(spark: SparkSession) -> tuple[GBTClassificationModel, float]:
    """Trees over constructed examples, and the least margin with ``PRECISION`` on a part kept from training."""
    rows = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(examples(spark).coalesce(1)).cache()
    learn, rest = rows.filter("id % 4 > 0"), rows.filter("id % 4 = 0")
    model = GBTClassifier(maxIter=12, maxDepth=5, stepSize=0.3, seed=7).fit(learn)
    features = F.struct(*FEATURES)
    by_margin = rest.select(margin(model, features).alias("margin"), "label").groupBy("margin").agg(F.sum("label").alias("right"), F.count("*").alias("n"))
    right = n = 0
    least = float("inf")
    for row in by_margin.orderBy(F.desc("margin")).collect():  # one row for each set of leaves in a bounded sample
        right, n = right + row.right, n + row.n
        if right >= PRECISION * n:
            least = row.margin
    rows.unpersist()
    return model, least


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans) for each row of (doc_id, text)."""
    found = with_exact_spans(docs)
    model, least = trained(docs.sparkSession)
    entry = lambda span, rank, kind: F.struct(span["start"].alias("start"), F.lit(rank).alias("rank"), F.concat_ws(":", kind, span["start"], span["end"]).alias("name"))
    chosen = F.filter("proposals", lambda p: ~touches(p) & (margin(model, p) >= least))
    added = F.transform(chosen, lambda p: entry(p, len(PATTERNS), F.when(p["generator"] >= len(NUMBERS), "address").otherwise("number")))
    entries = lambda rank, kind: F.transform(kind, lambda span: entry(span, rank, F.lit(kind)))
    exact = F.concat(*(entries(rank, kind) for rank, kind in enumerate(PATTERNS)))
    joined = lambda spans: F.array_join(F.array_distinct(F.transform(F.array_sort(spans), lambda span: span["name"])), ",")
    return found.select(
        "doc_id",
        *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in PATTERNS),
        F.sha2(joined(exact), 256).alias("base_sha256"),
        joined(F.concat(exact, added)).alias("spans"),
    )


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document."""
    return find_personal_data(spark.read.parquet(f"{tables_dir}/documents.parquet"))

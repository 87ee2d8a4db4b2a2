"""Secrets in texts: known shapes, and strings that pass a battery of randomness tests.

Known shapes are values assigned to a telling name (``assign``), access keys (``access``) and long hex
numbers (``hex``).  Any other long run of key characters is a candidate (``random``): its encoding is
inferred from its characters, and over that alphabet it must pass for random in three tests: chi-squared
for even use of the alphabet, runs about the middle of the alphabet, and serial correlation.

Short strings pass such tests too easily, so each candidate also gets a bound on the chance that an ordinary
name, path or number looks as random.  A model of ordinary strings says how likely each character is after
the one before it; a string that is 2**b times as likely under even use of its alphabet has a chance of at
most 2**-b.  The Benjamini-Hochberg procedure on these, within classes of length, keeps the expected share of
ordinary strings among the findings below a limit.  It needs only a histogram of the chances, whose size does
not depend on the data.

Everything runs as Spark SQL expressions on whole texts, which are scanned once.
"""

from __future__ import annotations

from math import log2

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.storage import stored

_ASSIGN = (r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = r"AKIA[A-Z0-9]{16,}"
_HEX = r"[0-9a-f]{24,}"
_CANDIDATE = r"[A-Za-z0-9+/_-]{20,}={0,2}"
#: Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")
_DIGITS, _UPPER, _LOWER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_SYMBOLS = _DIGITS + _UPPER + _LOWER + "+/_-"
#: Encodings from narrow to wide: pattern of the whole string, and alphabet.
ENCODINGS = (
    (r"^[0-9A-F]+$", _DIGITS + "ABCDEF"),
    (r"^[0-9a-f]+$", _DIGITS + "abcdef"),
    (r"^[a-z]+$", _LOWER),
    (r"^[A-Z]+$", _UPPER),
    (r"^[A-Z2-7]+$", "234567" + _UPPER),
    (r"^[a-z0-9]+$", _DIGITS + _LOWER),
    (r"^[A-Z0-9]+$", _DIGITS + _UPPER),
    (r"^[A-Za-z]+$", _UPPER + _LOWER),
    (r"^[A-Za-z0-9]+$", _DIGITS + _UPPER + _LOWER),
    (r"^[A-Za-z0-9+/]+$", _DIGITS + _UPPER + _LOWER + "+/"),
    (r"^[A-Za-z0-9_-]+$", _DIGITS + _UPPER + _LOWER + "_-"),
    (r"^.+$", _SYMBOLS),
)
#: Bits, in quarters as base-36 digits, that each letter (a to z) costs after a, after b and so on, in prose of several languages.
_LETTER_PAIRS = """
omimmrqpisqgk9nprfebgpqrps jsor8ssslfs8sshqsnorgsssfs hsosfss7csnhssersnrelsssss imrm6ssmcssmsmdssnhjisosps
gpjekmqpjssklcnmoadhoopkpq goqsfmpndsqlsq7qsdnggqrsqq enqs7snigsriqgjqsjhigqossq bors5srlgsrormfrsmmjrrossr
mnhoflorqsrlm7cprnedsorrsr 5sqs6sssssssssqsssssmsssss nsrs2spsissrspslspjsnsosss dsrm7nssessdrshrsrkljrrsbs
fmss4ssscsssnsigsroqlsssrs gnhcerdmjsrmplgqrngbnppsqr qknkqfqslsrnk7pmsbkjdpnsss 8sspeasrmsshssfksfqhqsssns
ssssssssssssssssssss1sssss enon7rmmfsqnmjgpsjhinqosnr lpfqcsqcgrrnppjlqog8jsqsos hqqsdss6bssprpgrsikknrqsmn
ilmqapnpjsrhjblkqggfrqqfsr asss5sss9sssrsgsssssssssss esssiss59ssqsnhssonsssrsss dsbsbssrhssllsgcliqeslsqrs
jlpsessigsslqefasmecsrhsss fnnq7popgqpopsopqqnn7pssnp
""".split()
#: How often a digit, capital, small letter or mark (across) follows each of them (down) in names, paths and numbers.
_TURNS = ((0.8, 0.05, 0.05, 0.1), (0.04, 0.75, 0.15, 0.06), (0.04, 0.05, 0.85, 0.06), (0.25, 0.2, 0.5, 0.05))
#: Largest deviation, in standard deviations, at which a string still passes a test.
_PASS = 3.0
_BINS = 300


def _matches(text: Column, pattern: str, kind: str) -> Column:
    """Array of (rank, gap, found) of all matches in order; ``gap`` counts the code points since the match before.

    A last entry without ``found`` stands for the text after the last match.
    """
    entry = lambda before, found: F.struct(F.lit(KINDS.index(kind)).alias("rank"), F.length(before).alias("gap"), found.alias("found"))
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.when(text.rlike(pattern), F.zip_with(F.split(text, pattern, -1), found, entry)).otherwise(
        F.array().cast("array<struct<rank:int,gap:int,found:string>>"))


def _spans(scanned: DataFrame) -> DataFrame:
    """One row (row, span) per secret of a known shape and per candidate that overlaps none.

    Sums and comparisons run over each text's matches in order, so their time grows with the number of matches.
    """
    matches = scanned.select("row", F.posexplode("matches").alias("place", "match")).where("match.found IS NOT NULL").select("row", "place", "match.*")
    end = F.sum(F.col("gap") + F.length("found")).over(Window.partitionBy("row", "rank").orderBy("place")).cast("int")
    placed = matches.withColumn("end", end).withColumn("start", F.col("end") - F.length("found"))
    placed = placed.where((F.col("rank") != KINDS.index("assign")) | (F.length(F.regexp_extract("found", _ASSIGN, 2)) >= 6))
    known, own = F.col("rank") != KINDS.index("random"), Window.partitionBy("row")
    reached = F.max(F.when(known, F.col("end"))).over(own.orderBy("start"))
    following = F.min(F.when(known, F.col("start"))).over(own.orderBy(F.desc("start")))
    overlaps = F.coalesce(F.col("reached") > F.col("start"), F.lit(False)) | F.coalesce(F.col("following") < F.col("end"), F.lit(False))
    return (placed.withColumns({"reached": reached, "following": following}).where(known | ~overlaps)
            .select("row", F.struct("start", "rank", "end", "found").alias("span")))


def _ordinary_bits(before: str, char: str) -> float:
    """Bits that ``char`` costs after ``before`` in an ordinary string."""
    kind = lambda c: 0 if c.isdigit() else 1 if c.isupper() else 2 if c.islower() else 3
    turn = -log2(_TURNS[kind(before)][kind(char)])
    if not char.isalpha():
        return turn + log2(10 if char.isdigit() else 4)
    if not before.isalpha():
        return turn + log2(26)
    return turn + int(_LETTER_PAIRS[_LOWER.index(before.lower())][_LOWER.index(char.lower())], 36) / 4


#: For each symbol after each other, in the order of ``_SYMBOLS``.
_ORDINARY_BITS = ",".join(f"{_ordinary_bits(a, b):.3f}" for a in _SYMBOLS for b in _SYMBOLS)


def _tested(spans: DataFrame) -> DataFrame:
    """Candidates with ``passes`` (random by all tests) and ``chance`` (an ordinary string looks as random)."""
    value = F.rtrim(F.col("found"), F.lit("="))
    chosen = F.coalesce(*[F.when(value.rlike(p), F.lit(a)) for p, a in ENCODINGS])
    codes = F.transform(F.split("value", ""), lambda c: F.instr(F.col("alphabet"), c) - F.lit(1))
    symbols = F.transform(F.split("value", ""), lambda c: F.instr(F.lit(_SYMBOLS), c) - F.lit(1))
    costs = F.split(F.lit(_ORDINARY_BITS), ",").cast("array<double>")
    ordinary = F.aggregate("symbols", F.struct(F.lit(-1).alias("before"), F.lit(0.0).alias("bits")), lambda a, x: F.struct(
        x.alias("before"), (a["bits"] + F.when(a["before"] < 0, 0.0).otherwise(F.get(costs, a["before"] * len(_SYMBOLS) + x))).alias("bits")),
        lambda a: a["bits"])
    total = lambda xs: F.aggregate(xs, F.lit(0.0), lambda a, x: a + x)
    squares = total(F.transform(F.array_distinct("codes"), lambda c: F.pow(F.size(F.filter("codes", lambda x: x == c)), F.lit(2.0))))
    k, n = F.length("alphabet").cast("double"), F.size("codes").cast("double")
    pairs = F.transform(F.slice("codes", F.lit(2), F.size("codes") - 1), lambda x, i: F.struct(x.alias("b"), F.get("codes", i).alias("a")))
    middle = (k - 1) / 2
    free = k - 1
    uneven = k * squares / n - n
    changes = F.size(F.filter("pairs", lambda p: (p["a"] > middle) != (p["b"] > middle)))
    product = total(F.transform("pairs", lambda p: (p["a"] - middle) * (p["b"] - middle)))
    spread = (k * k - 1) / 12
    half = F.floor(k / 2) / k
    turn = 2 * half * (1 - half)
    passes = ((F.col("uneven") - free) / F.sqrt(2 * free) < _PASS) & (F.abs("runs") < _PASS) & (F.abs("serial") < _PASS)
    return (spans.withColumn("value", value).withColumn("alphabet", chosen)
            .withColumns({"codes": codes, "symbols": symbols}).withColumns({"pairs": pairs, "surplus": ordinary - (n - 1) * F.log2(k)})
            .withColumns({"uneven": uneven, "runs": (changes - (n - 1) * turn) / F.sqrt((n - 1) * turn * (1 - turn)),
                          "serial": product / (spread * F.sqrt(n - 1))})
            .withColumn("passes", passes)
            .withColumns({"chance": F.when(F.col("passes") & (F.col("surplus") > 0), F.pow(F.lit(2.0), -F.col("surplus"))).otherwise(1.0),
                          "size_class": F.least(F.floor(F.log2(n)), F.lit(12)).cast("int")}))


def _limits(tested: DataFrame, rate: float) -> DataFrame:
    """Per class of length, the first bin of ``-10 log10(chance)`` that the procedure accepts."""
    bins = tested.groupBy("size_class", "bin").agg(F.count(F.lit(1)).alias("n"))
    down = Window.partitionBy("size_class").orderBy(F.desc("bin"))
    every = Window.partitionBy("size_class")
    return (bins.withColumns({"found": F.sum("n").over(down), "all": F.sum("n").over(every)})
            .where(F.pow(F.lit(10.0), -F.col("bin") / 10) * F.col("all") <= rate * F.col("found"))
            .groupBy("size_class").agg(F.min("bin").alias("limit")))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rate: float = 0.01) -> DataFrame:
    """One row per row of ``docs``: the id and ``secrets``, an array of (start, rank, end, found).

    ``rank`` indexes ``KINDS``; spans are ordered by start and rank.  Random strings that overlap a known
    shape are left to it.  ``rate`` bounds the expected share of ordinary strings among the random ones.
    A null text is empty and has no secrets; repeated rows are scanned each.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    matches = F.concat(*[_matches(text, pattern, kind) for pattern, kind in zip((_ASSIGN, _ACCESS, _HEX, _CANDIDATE), KINDS)])
    scanned = stored(docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), matches.alias("matches")), "scanned")
    spans = stored(_spans(scanned), "spans")
    candidate = F.col("span.rank") == KINDS.index("random")
    tested = _tested(spans.where(candidate).select("row", "span", "span.found"))
    tested = stored(tested.select("row", "span", "passes", "size_class",
                                  F.least(F.floor(-10 * F.log10(F.greatest("chance", F.lit(1e-30)))), F.lit(_BINS)).cast("int").alias("bin")), "tested")
    random = tested.where("passes").join(F.broadcast(_limits(tested, rate)), "size_class").where("bin >= limit").select("row", "span")
    secrets = spans.where(~candidate).unionByName(random).groupBy("row").agg(F.array_sort(F.collect_list("span")).alias("secrets"))
    none = F.array().cast(secrets.schema["secrets"].dataType)
    return scanned.select("row", "id").join(secrets, "row", "left").select(F.col("id").alias(id_col), F.coalesce("secrets", none).alias("secrets"))


def secret_report(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", rate: float = 0.01) -> DataFrame:
    """Per document the number of secrets of each known kind and all spans as ``kind:start:end``."""
    named = lambda s: F.concat_ws(":", F.element_at(F.array(*map(F.lit, KINDS)), s["rank"] + 1), s["start"], s["end"])
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["rank"] == KINDS.index(kind))).cast("long")
    listed = lambda spans: F.array_join(F.transform(spans, named), ",")
    return find_secrets(docs, id_col, text_col, rate).select(
        id_col, *[count(kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(listed(F.filter("secrets", lambda s: s["rank"] < KINDS.index("random"))), 256).alias("base_sha256"),
        listed("secrets").alias("spans"))

"""Replacing personal data with surrogates, in built-in functions only.

Each detected entity becomes another of its kind: same format, country code, title and script. A
name is found by its title; each of its parts is then replaced wherever the text has it. The
replacement comes from a keyed hash of the entity's plain form, so all mentions of one entity, however
written, get the same one. A check over the whole corpus finds entities that would share a
surrogate, or get one that is someone's real data; those are hashed again until none is left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .columns import filled, let, written

EMAIL = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+"
# A country code by the lengths that are in use, and the zero that is dialled within a country.
COUNTRY = r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
TRUNK = r"[ .-]?\(?0"
# With a country code in any layout, else 3-3-4, or with a leading zero in pairs or behind an area code.
PHONE = (
    r"(?<![\p{L}\p{N}+])(?:\+[1-9](?:[ .()/-]{0,2}\d){7,14}|\(?\d{3}\)?[ .-]\d{3}[ .-]\d{4}"
    r"|0[1-9](?:[ .-]\d\d){4}|\(?0[1-9]\d{1,3}\)?[ /-]\d{3,4}[ -]?\d{3,5})(?!\d)"
)
CARD = r"(?<!\d)\d{4}(?:[ -]?\d{4}){3}(?!\d)"
ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
# The length is looked at first: few places have it, and looking for a label before each place takes far longer.
SECRET = r"(?i:(?=[\w+/-]{16})(?<=(?:token|secret|password|api_key|apikey)\s{0,3}[=:]\s{0,3}[\"']?)[\w+/-]{16,})|(?<![\p{L}\p{N}])[0-9a-fA-F]{32,64}(?![\p{L}\p{N}])"
ENTITY = "|".join([EMAIL, SECRET, CARD, PHONE, ADDRESS])

TITLE = r"(?:Mr|Mrs|Ms|Miss|Mister|Dr|Prof|Herrn?|Frau|Mme|Mlle|Madame|Monsieur|Sr|Sra|Srta|Señora?|Señorita)(?![\p{L}\p{M}])"
# One part of a name, with inner capitals, hyphens and apostrophes, but without the s of a possessive.
PART = r"(?:\p{Lu}['’])?[\p{Lu}\p{Lt}\p{Lo}][\p{L}\p{M}]+(?:['’-](?!s(?![\p{L}\p{M}]))\p{L}[\p{L}\p{M}]*)*"
# Long secrets may consist of letters, too, but hardly with a name's capitals.
LONG_NAME = r"['’\p{Lo}]|^(?:\p{Lu}\p{Ll}+)+(?:-(?:\p{Lu}\p{Ll}+)+)*$|^[\p{Lu}-]+$"
LINK = r"(?:(?:von|van|vom|zu|zur|der|den|dem|de|del|della|di|da|dos|du|la|las|los|le|y|bin|ibn|al|el) )*"
PIECE = rf"{LINK}(?!{TITLE})(?:{PART}|\p{{Lu}}\.)"
TITLED = rf"(?<![\p{{L}}\p{{N}}]){TITLE}\.? ({PIECE}(?: {PIECE}){{0,4}})"

# Pairs of a consonant and a vowel that surrogate names and mail boxes are built from, one for each hexadecimal digit.
LATIN = ["ba", "de", "fi", "go", "ku", "la", "me", "ni", "po", "ru", "sa", "te", "vi", "wo", "zu", "ha"]
SCRIPTS = {
    "Cyrillic": ["ба", "де", "фи", "го", "ку", "ла", "ме", "ни", "по", "ру", "са", "те", "ви", "во", "зу", "ха"],
    "Greek": ["βα", "δε", "φι", "γο", "κυ", "λα", "με", "νι", "πο", "ρυ", "σα", "τε", "βι", "θο", "ζυ", "χα"],
    "Arabic": ["با", "دي", "في", "جو", "كو", "لا", "مي", "ني", "بو", "رو", "سا", "تي", "وي", "وا", "زو", "ها"],
    "Hebrew": ["בא", "די", "פי", "גו", "קו", "לא", "מי", "ני", "פו", "רו", "סא", "תי", "וי", "בו", "זו", "הא"],
    "Devanagari": ["बा", "दे", "फि", "गो", "कु", "ला", "मे", "नि", "पो", "रु", "सा", "ते", "वि", "वो", "जु", "हा"],
    "Han": list("安德飞高库拉梅尼波鲁萨特维沃祖哈"),
    "Hangul": list("바데피고쿠라메니포루사테비워주하"),
    "Katakana": list("バデフゴクラメニポルサテビヲズハ"),
    "Hiragana": list("ばでふごくらめにぽるさてびをずは"),
    "Thai": ["บา", "เด", "ฟี", "โก", "คู", "ลา", "เม", "นี", "โพ", "รู", "ซา", "เท", "วี", "โว", "ซู", "ฮา"],
}


def name_parts(text: Column) -> Column:
    """All parts of the names that the text has after a title; a longer part comes before its own beginning."""
    parts = F.flatten(F.transform(F.regexp_extract_all(text, F.lit(TITLED), F.lit(1)), lambda name: F.split(name, " ")))
    whole = let(F.filter(parts, lambda x: x.rlike(f"^(?:{PART})$")), lambda x: F.concat(x, F.transform(x, F.upper)))
    return F.sort_array(F.array_distinct(whole), asc=False)


def entity_pattern(names: Column) -> Column:
    """What to replace in a text with these parts of names."""
    named = F.concat(F.lit(ENTITY + r"|(?<![\p{L}\p{M}])(?:"), F.array_join(names, "|"), F.lit(r")(?![\p{L}\p{M}])"))
    return F.when(F.size(names) > 0, named).otherwise(F.lit(ENTITY))


NUMBER = r"^[\d+() ./-]+$"


def plain(entity: Column) -> Column:
    """The form that all mentions of one entity share: a phone number's digits as dialled within its country, less the first zero, a card's digits, else lower case."""
    digits = F.regexp_replace(entity, r"\D", "")
    number = entity.rlike(NUMBER) & ~entity.rlike(f"^(?:{ADDRESS})$")
    national = F.regexp_replace(F.regexp_replace(F.regexp_replace(entity, COUNTRY, ""), r"\D", ""), "^0", "")
    return F.when(number, F.when(F.length(digits) == 16, digits).otherwise(national)).otherwise(F.lower(entity))


def syllables(code: Column, of: list[str], n: int) -> Column:
    table = F.array(*map(F.lit, of))
    return F.concat(*[F.get(table, F.conv(F.substring(code, k + 1, 1), 16, 10).cast("int")) for k in range(n)])


def surrogate(entity: Column, key: str, attempt: Column) -> Column:
    """The replacement of one mention."""
    code = F.sha2(F.concat(F.lit(key), F.sha2(F.concat_ws("|", F.lit(key), attempt.cast("string"), plain(entity)), 256)), 256)

    def build(c: Column) -> Column:
        octets = [(F.conv(F.substring(c, 2 * k + 1, 2), 16, 10).cast("int") % 254 + 1).cast("string") for k in range(4)]
        digits = F.translate(c, "0abcdef", "7123456")  # without zeros, which could be read as dialled ones
        size, kept = F.length(F.regexp_replace(entity, r"\D", "")), F.length(F.regexp_extract(entity, f"{COUNTRY}{TRUNK}|^{TRUNK}|{COUNTRY}", 0))
        # Digits are set from the right, so a number written with and without its country code agrees.
        redrawn = F.array_join(
            F.transform(
                F.sequence(F.lit(1), F.length(entity)),
                lambda i: let(F.substring(entity, i, F.lit(1)), lambda x: F.when(x.rlike(r"\d") & (i > kept), F.substring(digits, F.length(F.regexp_replace(F.substring(entity, i, F.length(entity)), r"\D", "")), F.lit(1))).otherwise(x)),
            ),
            "",
        )
        name = F.coalesce(*[F.when(entity.rlike(rf"\p{{Is{script}}}"), syllables(c, of, 6)) for script, of in SCRIPTS.items()], syllables(c, LATIN, 6))
        return (
            F.when(entity.contains("@"), F.concat(syllables(c, LATIN, 5), F.lit("."), F.substring(digits, 20, 4), F.lit("@"), syllables(F.substring(c, 30, 9), LATIN, 3), F.lit(".example")))
            .when(entity.rlike(f"^(?:{ADDRESS})$"), F.concat_ws(".", *octets))
            .when((size >= 8) & entity.rlike(NUMBER), redrawn)
            .when(entity.rlike(f"^(?:{PART})$") & ((F.length(entity) < 16) | entity.rlike(LONG_NAME)), F.initcap(name))
            .otherwise(F.substring(F.repeat(c, 8), F.lit(1), F.length(entity)))
        )

    return let(code, build)


def clashes(entities: DataFrame, key: str) -> DataFrame:
    """Entities (plain, entity) that need another attempt, with the attempt that gives each a surrogate of its own."""
    open_rows, found = entities.withColumn("attempt", F.lit(0)), None
    while True:
        tried = open_rows.withColumn("new", plain(surrogate(F.col("entity"), key, F.col("attempt"))))
        owner = tried.groupBy("new").agg(F.min("plain").alias("owner"))
        real = entities.select(F.col("plain").alias("new"), F.lit(True).alias("real"))
        judged = tried.join(owner, "new").join(real, "new", "left")
        next_rows = judged.withColumn("attempt", F.col("attempt") + (F.col("real").isNotNull() | (F.col("plain") != F.col("owner"))).cast("int"))
        moved = written(next_rows.where("attempt > 0").select("plain", "entity", "attempt"), "surrogate-clashes")
        state = moved.agg(F.count(F.lit(1)), F.sum("attempt")).first()
        if state == found:
            return moved
        found = state
        open_rows = entities.join(moved.select("plain", "attempt"), "plain", "left").select("plain", "entity", F.coalesce("attempt", F.lit(0)).alias("attempt"))


def replace_personal_data(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`row` (the input row as a struct), `replaced` (its text with surrogates) and n_entities.

    A text without entities is unchanged; a null text stays null. Rows are judged one by one, so null
    or repeated ids do no harm.
    """
    text = F.col("row")[text_col]
    named = docs.select(F.struct("*").alias("row")).select("row", F.xxhash64(text).alias("key"), name_parts(filled(text)).alias("names"))
    parts = named.select("*", F.regexp_extract_all(filled(text), entity_pattern(F.col("names")), F.lit(0)).alias("entities"))
    mentions = parts.where(F.size("entities") > 0).select("key", F.explode("entities").alias("entity")).distinct()
    mentions = written(mentions.withColumn("plain", plain(F.col("entity"))), "surrogate-mentions")
    again = clashes(mentions.groupBy("plain").agg(F.min("entity").alias("entity")), key)
    by_text = mentions.join(again.select("plain", "attempt"), "plain").groupBy("key").agg(F.map_from_entries(F.collect_set(F.struct("entity", "attempt"))).alias("attempts"))
    known = parts.join(written(by_text, "surrogate-attempts"), "key", "left")  # few texts, and mostly none
    new = F.transform("entities", lambda e: surrogate(e, key, F.coalesce(F.col("attempts")[e], F.lit(0))))
    gaps = F.split(text, entity_pattern(F.col("names")), -1)
    joined = F.array_join(F.zip_with(gaps, new, lambda gap, e: F.concat(gap, F.coalesce(e, F.lit("")))), "")
    return known.select("row", F.when(F.size("entities") > 0, joined).otherwise(text).alias("replaced"), F.size("entities").alias("n_entities"))

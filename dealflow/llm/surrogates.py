"""Personal data replaced by made-up data of the same kind.

Detected are e-mail addresses, phone and card numbers, IP addresses, and names
after a title or greeting, below a closing phrase, or that begin with a common
given name. Each is replaced in its own format: digits by digits, letters by
letters of the same case, a card number by one with a right check digit, a name
by one of the same gender and script. The replacement follows from a secret key
and the entity in a plain form, so an entity has the same one everywhere, also
when it is written with other spaces or capitals. Before use, all replacements of
the corpus are compared: one that two entities share, or that is itself an
entity of the corpus, is drawn again, so different entities stay different.

Everything runs as DataFrame expressions. Texts without entities are not moved.
A null text stays null, an empty one empty. Rows may repeat, and ``doc_id`` may
be null; entities are looked up by text, never by position. All columns of the
input are kept as they are but the text and, where there is one, ``n_chars``.
"""

from __future__ import annotations

import secrets
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The session setting that holds the key of the surrogates.
KEY_CONF = "spark.dealflow.surrogateKey"
#: Titles that give a gender, and those that don't.
MALE = "Mr|Herr|Monsieur|Señor|Sr|Г-н"
FEMALE = "Mrs|Ms|Miss|Frau|Madame|Mme|Señora|Sra|Г-жа"
NEUTRAL = "Dr|Prof"
#: Common given names that are seldom places or other words.
WOMEN = ("Anna|Anne|Alice|Amélie|Andrea|Angela|Barbara|Beatriz|Birgit|Camille|Carmen|Catherine|Céline|Claudia|Cristina|Diana|Elena|Elisabeth|Elizabeth|Emily|Emma|Eva|Hannah|Heike|Helen|Inés|Isabel"
         "|Jennifer|Jessica|Julia|Julie|Karen|Katharina|Laura|Lena|Linda|Lisa|Lucía|Margaret|María|Maria|Marie|Marta|Mary|Monika|Nathalie|Nicole|Olivia|Patricia|Petra|Pilar|Sabine|Sandra|Sarah|Sofía|Sophie|Susan|Ursula")
MEN = ("Alejandro|Alexander|Andreas|Andrew|Antoine|Antonio|Carlos|Christian|Christophe|Daniel|David|Diego|Fernando|François|Frank|Hans|Henri|James|Javier|Jean|Jens|John|José|Joseph|Juan|Julien|Jürgen|Karl|Klaus"
       "|Laurent|Luis|Lukas|Manuel|Markus|Matthew|Michael|Michel|Miguel|Nicolas|Olivier|Pablo|Paul|Pedro|Peter|Philippe|Pierre|Rafael|Richard|Robert|Stefan|Thomas|Uwe|William|Wolfgang")
GREETING = "Dear|Hi|Hello|Hey|Liebe|Lieber|Hallo|Cher|Chère|Bonjour|Salut|Querido|Querida|Estimado|Estimada|Hola"
CLOSING = "[Rr]egards|[Ww]ishes|[Ss]incerely|Cheers|Grüße|Grüßen|Gruß|Cordialement|Saludos|Atentamente"
#: What greetings address that is no name.
NOBODY = "Sir|Madam|All|Team|Everyone|Everybody|There|World|Customers?|Friends?|Colleagues?|Kolleg|Kund|Freund|Welt|Client|Collègue|Ami|Tou|Monde|Cliente|Amig|Tod|Mundo|Señor|Herr|Frau|Madame|Monsieur"
_WORD = r"\p{Lu}\p{Ll}++(?:-\p{Lu}\p{Ll}++)?"
#: French, German and Spanish numbers, then any with a country code.
NATIONAL = (r"(?<![\w.,+-])(?:0[1-9](?:(?: \d\d){4}|(?:\.\d\d){4}|(?:-\d\d){4})|(?:\(0[1-9]\d{1,3}\)|0[1-9]\d{1,3})(?: ?/ ?| |-)(?:\d{5,8}(?:-\d{1,4})?|(?:\d\d ){2,3}\d\d)"
            r"|[6-9]\d\d(?: \d\d){3}|9\d \d{3} \d\d \d\d)(?![\w-]|[.,]\d)")
ABROAD = r"(?<![\w+])\+(?=\d(?:[ ()./-]{0,3}\d){7,14}(?![ ./-]?\d))\d{1,3}(?:[ ./-]?\(\d{1,4}\)\d{0,8}|[ ./-]\d{1,8}){1,7}(?!\w)"
KINDS = {
    "email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)",
    "card": r"(?<![\w-])\d(?:[ -]?\d){12,18}(?![\w-])",
    "phone": r"(?<![\w.-])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{2,4})[ .-]?\d{3,4}[ .-]\d{3,4}(?![\w-])|(?<!\w)\+\d{8,15}(?!\w)" + f"|{NATIONAL}|{ABROAD}",
    "name": rf"(?<!\p{{L}})(?:{MALE}|{FEMALE}|{NEUTRAL})\.? \p{{Lu}}\p{{L}}+(?: \p{{Lu}}\p{{L}}+)?"
            rf"|(?=\p{{Lu}})(?<!\p{{L}})(?:(?:{WOMEN}|{MEN}) (?:(?:de|de la|del|du|von|van|le) )?{_WORD}(?!\p{{L}})"
            rf"|(?<=(?<!\p{{L}})(?:{GREETING}) )(?!{NOBODY}){_WORD}(?: {_WORD})?(?=[,!\n]|$)"
            rf"|(?<=(?:{CLOSING}),?[ ]?\n{{1,2}})(?!{NOBODY}){_WORD}(?: {_WORD})?(?=\s*(?:\n|$)))",
}
ENTITY = "|".join(KINDS.values())

#: Given names by gender, and endings of made-up family names, for each script.
GIVEN = {("male", "latin"): "Adam Boris Carl David Emil Felix Hugo Ivan Jonas Leo Marco Nils Oscar Paul Simon Victor",
         ("female", "latin"): "Alice Berta Clara Diana Emma Flora Hanna Ida Julia Laura Maria Nora Olivia Paula Sofia Vera",
         ("male", "cyrillic"): "Антон Борис Виктор Глеб Денис Егор Иван Кирилл Лев Максим Никита Олег Павел Роман Сергей Юрий",
         ("female", "cyrillic"): "Алина Вера Галина Дарья Елена Жанна Зоя Ирина Лариса Мария Нина Ольга Полина Светлана Тамара Юлия"}
SYLLABLES = {"latin": "ba ce di fo gu ha je ki lo mu na pe ri so tu va", "cyrillic": "ба ве ги до жу за ке ли мо ну па ре си то фу ха"}


def _may_hold_entity(text: Column) -> Column:
    """A quick look that no entity escapes: each has an at sign or a digit, or is a name."""
    return text.rlike("[@0-9]") | text.rlike(KINDS["name"])


def _split(words: str) -> Column:
    return F.array(*map(F.lit, words.split()))


def _number(digest: Column, at: int, size: int) -> Column:
    """A number from the digest's hexadecimal digits ``at`` to ``at + size``."""
    return F.conv(F.substring(digest, at + 1, size), 16, 10).cast("long")


def _plain(kind: Column, entity: Column) -> Column:
    """The form in which different spellings of an entity are one."""
    digits = F.regexp_replace(entity, r"\D", "")
    return (F.when(kind == "email", F.lower(entity)).when(kind.isin("card", "phone"), digits).when(kind == "ip", entity)
            .otherwise(F.lower(entity)))


def _characters(text: Column, digest: Column, keep: Column) -> Column:
    """Letters and digits from place ``keep`` on drawn anew, each within its own class."""
    stream = F.concat(digest, F.sha2(digest, 256), F.sha2(F.concat(digest, F.lit("+")), 256))

    def drawn(c, i):
        value = F.conv(F.substring(stream, F.pmod(3 * i, F.lit(189)).cast("int") + 1, F.lit(3)), 16, 10).cast("int")
        letter = lambda first, n: F.char(F.lit(first) + value % n)
        return F.when(i < keep, c).when(c.between("0", "9"), letter(48, 10)).when(c.between("a", "z"), letter(97, 26)).when(c.between("A", "Z"), letter(65, 26)).otherwise(c)

    return F.array_join(F.transform(F.split(text, ""), drawn), "")


def _card(entity: Column, digest: Column) -> Column:
    """First digit and grouping kept, the others drawn, the last one the check digit."""
    drawn = _characters(entity, digest, F.lit(1))
    digits = F.split(F.reverse(F.regexp_replace(F.substring(drawn, F.lit(1), F.length(drawn) - 1), r"\D", "")), "")
    doubled = F.transform(digits, lambda d, i: F.when(i % 2 == 0, (2 * d.cast("int")) % 10 + F.floor(2 * d.cast("int") / 10)).otherwise(d.cast("int")).cast("int"))
    total = F.aggregate(doubled, F.lit(0), lambda a, b: a + b)
    return F.concat(F.substring(drawn, F.lit(1), F.length(drawn) - 1), F.pmod(-total, F.lit(10)).cast("string"))


def _given(word: Column, gender: Column, digest: Column, draw: Column) -> Column:
    """A given name of the gender and script, more of them joined the more often it was drawn."""
    latin = ~word.rlike(r"\p{IsCyrillic}")
    gender = F.coalesce(gender, F.when(_number(digest, 0, 1) % 2 == 0, "male").otherwise("female"))

    def pick(at):
        return F.coalesce(*(F.when((gender == g) & (latin == (script == "latin")), F.get(_split(names), (_number(digest, at, 4) % len(names.split())).cast("int")))
                            for (g, script), names in GIVEN.items()))

    return F.concat_ws("-", pick(1), F.when(draw > 0, pick(5)), F.when(draw > 2, pick(9)), F.when(draw > 4, pick(13)), F.when(draw > 6, _family(word, digest, draw)))


def _family(word: Column, digest: Column, draw: Column) -> Column:
    """A made-up family name in the same script."""
    def made(syllables):
        pick = lambda at: F.get(_split(syllables), (_number(digest, at, 4) % len(syllables.split())).cast("int"))
        return F.initcap(F.concat(*map(pick, range(8, 32, 4)), F.when(draw > 2, F.concat(*map(pick, range(32, 60, 4)))).otherwise("")))

    return F.when(word.rlike(r"\p{IsCyrillic}"), made(SYLLABLES["cyrillic"])).otherwise(made(SYLLABLES["latin"]))


def _surrogate(kind: Column, entity: Column, gender: Column, digest: Column, draw: Column) -> Column:
    """A replacement in the entity's format. Where drawing anew didn't help, addresses and phone numbers grow."""
    octets = [(_number(digest, 4 * i, 4) % 254 + 1).cast("string") for i in range(4)]
    at = F.instr(entity, "@")
    more = F.substring(digest, F.lit(1), F.greatest(draw - 2, F.lit(0)))
    letters, digits = F.translate(more, "0123456789", "ghijklmnop"), F.translate(more, "abcdef", "012345")
    mail = F.concat(_characters(F.substring(entity, F.lit(1), at - 1), digest, F.lit(0)), letters, F.lit("@"),
                    _characters(F.regexp_extract(entity, r"@(.*)\.[^.]+$", 1), F.sha2(F.concat(digest, F.lit("@")), 256), F.lit(0)), F.lit(".example"))
    country = F.length(F.regexp_extract(entity, r"^(?:\+\d{1,3}(?=[ ./(-])|\(?0)", 0))
    return (F.when(kind == "email", mail).when(kind == "ip", F.concat_ws(".", *octets)).when(kind == "card", _card(entity, digest))
            .when(kind == "phone", F.concat(_characters(entity, digest, country), digits)).when(kind == "given", _given(entity, gender, digest, draw))
            .otherwise(_family(entity, digest, draw)))


def _distinct_surrogates(parts: DataFrame, key: str) -> DataFrame:
    """``surrogate`` for each ``kind``, ``part`` and ``gender``, different for different parts."""
    part, who = F.col("part"), F.concat_ws("\u0001", "plain", "gender")
    drawn = parts.withColumn("plain", _plain(F.col("kind"), part)).withColumn("who", who).withColumn("draw", F.lit(0))
    taken = drawn.select(F.col("kind"), F.col("plain").alias("made_plain")).distinct()
    while True:
        digest = F.sha2(F.concat_ws("\u0001", F.lit(key), "kind", "who", F.col("draw").cast("string")), 256)
        made = drawn.withColumn("surrogate", _surrogate(F.col("kind"), part, F.col("gender"), digest, F.col("draw")))
        made = made.withColumn("made_plain", _plain(F.col("kind"), F.col("surrogate"))).checkpoint()
        # The part drawn least often keeps a shared surrogate, of these the smallest.
        owners = made.groupBy("kind", "made_plain").agg(F.min(F.struct(-F.col("draw"), "who")).alias("owner"), F.max(F.struct(-F.col("draw"), "who")).alias("other"))
        clashes = owners.where("owner != other").select("kind", "made_plain", F.col("owner.who").alias("keeps"))
        clashes = clashes.unionByName(owners.join(taken, ["kind", "made_plain"], "left_semi").select("kind", "made_plain", F.lit(None).cast("string").alias("keeps")))
        clashes = clashes.groupBy("kind", "made_plain").agg(F.min(F.struct(F.col("keeps").isNotNull(), "keeps"))["keeps"].alias("keeps"))
        if clashes.isEmpty():
            return made.select("kind", "part", "gender", "surrogate")
        again = made.join(clashes.withColumn("clash", F.lit(True)), ["kind", "made_plain"], "left")
        more = F.coalesce(F.col("clash") & ~F.col("who").eqNullSafe(F.col("keeps")), F.lit(False))
        drawn = again.select("kind", "part", "gender", "plain", "who", (F.col("draw") + more.cast("int")).alias("draw"))


def surrogates(entities: DataFrame, key: str) -> DataFrame:
    """``entity`` and its ``surrogate`` for distinct ``entity`` texts: different entities get different ones.

    Given and family names are replaced each on their own, so a person stays one
    with and without title or given name.
    """
    entity, title = F.col("entity"), F.col("title")
    kind = reduce(lambda rest, k: F.when(entity.rlike(rf"^(?:{KINDS[k]})$"), k).otherwise(rest), ["phone", "card", "ip", "email"], F.lit("name"))
    rows = entities.select("entity", kind.alias("kind")).withColumn("title", F.when(F.col("kind") == "name", F.regexp_extract(entity, rf"^(?:{MALE}|{FEMALE}|{NEUTRAL})\.?(?= )", 0)))
    words = F.split(F.trim(F.substring(entity, F.length(title) + 1, F.length(entity))), " ")
    several = F.size("words") > 1
    rows = rows.withColumn("words", words).withColumn("given", F.when(several | (title == ""), F.element_at("words", 1))).withColumn(
        "last", F.when(F.col("kind") != "name", entity).when(several | (title != ""), F.element_at("words", -1)))
    told = F.when(title.rlike(rf"^(?:{FEMALE})\b"), "female").when(title.rlike(rf"^(?:{MALE})\b"), "male")
    told = F.coalesce(told, F.when(F.col("given").rlike(f"^(?:{WOMEN})$"), "female").when(F.col("given").rlike(f"^(?:{MEN})$"), "male"))
    rows = rows.withColumn("told", told)
    # Where nothing tells the gender, another mention of the given name may.
    known = rows.where("given is not null").groupBy("given").agg(F.max("told").alias("known"))
    rows = rows.join(known, "given", "left").select("entity", "title", "given", F.coalesce("told", "known").alias("gender"), "last",
                                                    F.when(F.col("kind") == "name", "family").otherwise(F.col("kind")).alias("kind")).checkpoint()
    given = rows.where("given is not null").select(F.lit("given").alias("kind"), F.col("given").alias("part"), "gender")
    rest = rows.where("last is not null").select("kind", F.col("last").alias("part"), F.lit(None).cast("string").alias("gender"))
    made = _distinct_surrogates(given.unionByName(rest).distinct(), key)
    first = made.where("kind = 'given'").select(F.col("part").alias("given"), F.coalesce("gender", F.lit("")).alias("g"), F.col("surrogate").alias("new_given"))
    other = made.where("kind != 'given'").select("kind", F.col("part").alias("last"), F.col("surrogate").alias("new_last"))
    rows = rows.withColumn("g", F.coalesce("gender", F.lit(""))).join(first, ["given", "g"], "left").join(other, ["kind", "last"], "left")
    return rows.select("entity", F.concat_ws(" ", F.when(title != "", title), "new_given", "new_last").alias("surrogate"))


def _secret(spark: SparkSession) -> str:
    """The key named by ``spark.dealflow.surrogateKey``; without one, a new key that nobody learns."""
    return spark.conf.get(KEY_CONF, None) or secrets.token_hex(32)


def replace_personal_data(docs: DataFrame, key: str | None = None, text: str = "text") -> DataFrame:
    """``docs`` with every detected entity replaced, and ``n_chars`` counted again.

    Runs with one ``key`` give an entity the same surrogate. It must stay secret,
    since whoever has it can find out which entity a surrogate stands for.
    """
    key, names = key or _secret(docs.sparkSession), docs.columns
    rows = docs.select(F.struct(*(F.col(f"`{n}`") for n in names)).alias("row"), F.col(text).alias("text"))
    rows = rows.withColumn("found", F.when(_may_hold_entity(F.col("text")), F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0))))
    some = F.coalesce(F.size("found") > 0, F.lit(False))
    held = rows.where(some).withColumn("id", F.xxhash64("text")).checkpoint()

    each = held.select("id", F.explode(F.array_distinct("found")).alias("entity")).distinct()
    table = surrogates(each.select("entity").distinct(), key)
    tables = each.join(table, "entity").groupBy("id").agg(F.map_from_entries(F.collect_list(F.struct("entity", "surrogate"))).alias("table"))
    between = F.split("text", ENTITY, -1)
    new = F.array_join(F.transform(between, lambda part, i: F.concat(part, F.coalesce(F.element_at("table", F.get("found", i)), F.lit("")))), "")
    done = held.join(tables, "id").select("row", new.alias("text"))
    rest = rows.where(~some).select("row", "text")

    def column(name: str) -> Column:
        kept = F.col("row").getField(name)
        return (F.col("text") if name == text else F.length("text").cast(docs.schema[name].dataType) if name == "n_chars" else kept).alias(name)

    return done.unionByName(rest).select(*map(column, names))


def documents_with_surrogates(spark: SparkSession, root: str) -> DataFrame:
    """All documents, personal data replaced."""
    return replace_personal_data(spark.read.parquet(f"{root}/documents.parquet"))

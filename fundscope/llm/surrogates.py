"""Personal data replaced by surrogates of the same kind and format.

A surrogate follows from a secret key and the value alone, so one person's address or number reads alike in all documents.  Values that
would share a surrogate, or get one that is a real value of the corpus, try again until all differ.  Given and family names count one by
one, without title, so that all forms of a person's name stay forms of one name.  All of it is Spark SQL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundscope.operators.materialize import materialize

#: Titles that tell no gender come last.
FEMALE_TITLES, MALE_TITLES, OTHER_TITLES = "Mrs|Ms|Miss|Frau|Mme|Señora|Госпожа", "Mr|Herr|Monsieur|Señor|Господин", "Dr|Professor|Prof"
#: Common given names, by which a full name is found without a title.
WOMEN = ("Mary|Patricia|Jennifer|Linda|Elizabeth|Barbara|Susan|Jessica|Sarah|Karen|Lisa|Nancy|Betty|Margaret|Sandra|Ashley|Emily|Kimberly|Donna|Michelle|Carol|Amanda|"
         "Melissa|Deborah|Stephanie|Rebecca|Laura|Helen|Sharon|Cynthia|Kathleen|Amy|Angela|Anna|Emma|Nicole|Samantha|Katherine|Christine|Rachel|Maria|Julia|Jane|Alice|"
         "Sofia|Olga|Ursula|Monika|Sabine|Carmen|Isabel|Lucía|Анна|Мария|Елена|Ольга|Наталья|Татьяна|Екатерина|Светлана|Ирина|Юлия")
MEN = ("James|Robert|John|Michael|David|William|Richard|Joseph|Thomas|Charles|Christopher|Daniel|Matthew|Anthony|Donald|Steven|Paul|Andrew|Joshua|Kenneth|Kevin|Brian|"
       "George|Timothy|Ronald|Edward|Jason|Jeffrey|Ryan|Jacob|Gary|Nicholas|Eric|Jonathan|Stephen|Larry|Justin|Scott|Brandon|Benjamin|Samuel|Gregory|Patrick|Frank|"
       "Alexander|Jack|Peter|Hans|Klaus|Jürgen|Wolfgang|Juan|Carlos|José|Luis|Pedro|Александр|Сергей|Владимир|Дмитрий|Андрей|Алексей|Иван|Михаил|Николай")
#: What counts as personal data, the first that fits.  Runs are possessive and begin at their first character, so that long words cost no more than their length.
KINDS = {
    "email": r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    "phone": r"(?:\+?\d{1,3}[\x20.-]?)?\(\d{2,4}\)\x20?\d{3}[\x20.-]?\d{4}(?!\d)|(?<![\d+])\+\d{1,3}(?:[\x20.-]\d{2,4}){2,4}(?!\d)|(?<![\w+])\+\d{8,15}(?!\d)"
             r"|(?<![\w.+-])(?:\+?1[\x20.-])?\d{3}[\x20.-]\d{3}[\x20.-]\d{4}(?!\w|[.-]\d)|(?<![\w.,+$€£#/=-])1?[2-9]\d{2}[2-9]\d{6}(?!\w|[.,-]\d)",
    "address": r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d.]*\d)",
    "card": r"(?<!\d)\d{4}(?:[\x20-]?\d{4}){2}[\x20-]?\d{1,7}(?!\d)",
    "social": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-]*\d)",
}
PERSONAL = "|".join(f"(?:{x})" for x in KINDS.values())
TITLE = rf"(?:{FEMALE_TITLES}|{MALE_TITLES}|{OTHER_TITLES})\.?[\x20\xA0]"
NAME_PART = r"(?:\p{Lu}['’])?+\p{Lu}[\p{L}\p{M}]++(?:['’-]\p{Lu}[\p{L}\p{M}]++)*+|\p{Lu}\."
#: Capitalised words that end a name, as in headlines, and small words within names.
NO_NAME = r"(?!(?:The|And|Or|Of|In|On|At|To|For|From|With|By|But|He|She|It|We|They|You|Is|Was|Has|Had|Will|Goes|Says|Said|Who|When|Where|Street|Road|Avenue|University|Inc|Ltd)(?!\p{L}))"
SMALL = r"(?:(?:van|von|der|den|de|del|della|di|da|dos|du|la|le|ten|ter|bin|ibn|al|el|y)[\x20\xA0])*+"
INITIALS = r"(?:\p{Lu}\.[\x20\xA0]?)*+"
FULL_PART = rf"{INITIALS}{SMALL}{NO_NAME}(?:{NAME_PART.removesuffix(r'|\p{Lu}\.')})"
#: Where a person is named in full or with a title.  The parts of such a name are then replaced wherever they stand in the text.
NAMED = rf"(?<![\p{{L}}\p{{M}}])(?=\p{{Lu}})(?:{TITLE}|(?=(?:{WOMEN}|{MEN})[\x20\xA0]{FULL_PART})){FULL_PART}(?:[\x20\xA0]{FULL_PART}){{0,3}}"
#: Names and initials by script and sort: f, m and n given names of women, men and both, i initials, s family names; the numbers of all are powers of two.
NAMES = {
    ("latin", "f"): "Anna Clara Elena Julia Laura Maria Nora Sofia", ("latin", "m"): "Adam Daniel David Jonas Leon Martin Paul Simon",
    ("cyrillic", "f"): "Анна Вера Елена Ирина Мария Нина Ольга София", ("cyrillic", "m"): "Антон Борис Виктор Иван Лев Павел Роман Юрий",
    ("latin", "n"): "Alex Chris Jamie Kim Robin Sam Taylor Toni", ("cyrillic", "n"): "Валя Женя Саша Слава",
    ("latin", "s"): "Adler Baker Carter Duval Ebner Fischer Garcia Hansen Keller Lopez Martin Novak Perez Richter Silva Weber",
    ("cyrillic", "s"): "Белов Волков Громов Дроздов Ершов Жуков Зимин Климов Лебедев Морозов Новиков Орлов Павлов Соколов Титов Юдин",
    ("latin", "i"): "A B C D E F G H J K L M N P R S", ("cyrillic", "i"): "А Б В Г Д Е И К Л М Н О П Р С Т",
}
#: Begins the value of a name part: its sort.
SORT = "^[fimns]\x20"


def _named(text: Column) -> Column:
    """Word and sort of each part of the names in ``text``, in order and without repeats."""
    def parts(name: Column) -> Column:
        words = F.regexp_extract_all(F.regexp_replace(name, f"^{TITLE}", ""), F.lit(NAME_PART), F.lit(0))
        def has(one_of: str) -> Column:
            return name.rlike(rf"^(?:(?:{OTHER_TITLES})\.?[\x20\xA0])?(?:{one_of})(?!\p{{L}})")
        given = F.when(has(f"{FEMALE_TITLES}|{WOMEN}"), "f").when(has(f"{MALE_TITLES}|{MEN}"), "m").otherwise("n")
        return F.transform(words, lambda word, i: F.struct(word.alias("word"), F.when(i == F.size(words) - 1, "s").when(word.endswith("."), "i").otherwise(given).alias("sort")))
    return F.array_sort(F.array_distinct(F.flatten(F.transform(F.regexp_extract_all(text, F.lit(NAMED), F.lit(0)), parts))))


def _pattern(named: Column) -> Column:
    """Expression for all personal data of a text with these name parts, longer parts before those that they begin with."""
    words = F.transform(F.reverse(named), lambda x: F.when(x["word"].endswith("."), F.concat(F.substring(x["word"], 1, 1), F.lit(r"\."))).otherwise(F.concat(x["word"], F.lit(r"(?![\p{L}\p{M}])"))))
    return F.when(F.size(named) > 0, F.concat(F.lit(PERSONAL + r"|(?<![\p{L}\p{M}])(?:"), F.array_join(F.array_distinct(words), "|"), F.lit(")"))).otherwise(PERSONAL)


def _like(value: Column, digest: Column) -> Column:
    """``value`` with each letter and digit replaced by another of its sort, as the digest's characters say."""
    def other(c: Column, i: Column) -> Column:
        pick = F.conv(F.substring(digest, i * 2 % 120 + 1, F.lit(2)), 16, 10).cast("int")
        return (F.when(c.rlike(r"\d"), (pick % 10).cast("string")).when(c.rlike(r"\p{Lu}"), F.char(pick % 26 + 65))
                .when(c.rlike(r"\p{L}"), F.char(pick % 26 + 97)).otherwise(c))
    return F.array_join(F.transform(F.split(value, ""), other), "")


def _name(value: Column, digest: Column, turn: int) -> Column:
    """A name part of the same sort and script; after the first try it is doubled or more."""
    def of(script: str, sort: str) -> Column:
        names = NAMES[script, sort].split()
        picks = (F.get(F.array(*map(F.lit, names)), F.conv(F.substring(digest, 1 + 4 * k, 4), 16, 10).cast("int") % len(names)) for k in range(1 + min(turn, 12)))
        return F.concat(F.concat_ws("." if sort == "i" else "-", *picks), F.lit("." if sort == "i" else ""))
    cyrillic = value.rlike(r"\p{IsCyrillic}")
    return F.coalesce(*(F.when(value.startswith(sort) & (cyrillic if script == "cyrillic" else ~cyrillic), of(script, sort)) for script, sort in NAMES))


def surrogate(value: Column, key: str, turn: int) -> Column:
    """The surrogate that ``value`` tries in this turn.  Mail gets a domain that is reserved for examples."""
    digest = F.sha2(F.concat_ws("\0", F.lit(key), F.lit(str(turn)), value), 512)
    byte = [F.conv(F.substring(digest, 2 * k + 1, 2), 16, 10).cast("int") for k in range(4)]
    local = F.concat(_like(F.substring_index(value, "@", 1), digest), F.substring(F.translate(digest, "abcdef", "012345"), 1, 3 * turn))
    return (F.when(value.contains("@"), F.concat(local, F.lit("@example."), F.get(F.array(*map(F.lit, ("com", "net", "org"))), byte[0] % 3)))
            .when(value.rlike(SORT), _name(value, digest, turn))
            .when(value.rlike(r"^\d{1,3}(\.\d{1,3}){3}$"), F.concat_ws(".", *(b % 254 + 1 for b in byte)))
            .otherwise(_like(value, digest)))


def surrogates(values: DataFrame, key: str) -> DataFrame:
    """value and surrogate for each distinct ``value``; no two surrogates are equal, and none is a value itself.

    Name parts begin with their sort and a space, which the surrogate leaves out.
    """
    left, done, turn = materialize(values.select("value").distinct()), None, 0
    every, real = left, left.select(F.regexp_replace("value", SORT, "").alias("surrogate"))
    while not left.isEmpty():
        tried = left.withColumn("surrogate", surrogate(F.col("value"), key, turn))
        free = tried.join(real, "surrogate", "left_anti")
        if done is not None:
            free = free.join(done.select("surrogate"), "surrogate", "left_anti")
        won = materialize(free.groupBy("surrogate").agg(F.min("value").alias("value")).select("value", "surrogate"))
        left = materialize(left.join(won, "value", "left_anti"))
        done, turn = won if done is None else done.union(won), turn + 1
    return every.withColumn("surrogate", F.lit("")) if done is None else done


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """doc_id, text with surrogates in place of personal data, and n_replaced.

    ``docs`` has doc_id and text; other columns are ignored.  Mail addresses, phone, card and social security numbers, network addresses and
    names after a title or with a common given name are replaced, and the parts of these names wherever else the text has them; everything else stays as it is, titles and a
    null text too.  Equal values get equal surrogates in all documents; each part of a name is a value.  Each input row gives a row.
    """
    texts = docs.select("doc_id", F.col("text").cast("string").alias("text"), F.xxhash64("text").alias("text_key"))
    texts = texts.withColumn("named", _named(F.col("text"))).withColumn("pattern", _pattern(F.col("named")))

    def value(match: Column) -> Column:
        sort = F.get(F.filter("named", lambda x: x["word"] == match), F.lit(0))["sort"]  # a given name first, if it is a family name too
        return F.coalesce(F.concat(sort, F.lit(" "), match), match)
    found = materialize(texts.select("text_key", "named", F.regexp_extract_all("text", F.col("pattern"), F.lit(0)).alias("found"))
                        .where("size(found) > 0").select("text_key", F.posexplode(F.transform("found", value)).alias("at", "value")).distinct())
    chosen = (found.join(surrogates(found, key), "value").groupBy("text_key")
              .agg(F.transform(F.array_sort(F.collect_list(F.struct("at", "surrogate"))), lambda x: x["surrogate"]).alias("chosen")))
    rebuilt = F.array_join(F.zip_with(F.split("text", F.col("pattern"), -1), F.col("chosen"), lambda gap, new: F.concat(gap, F.coalesce(new, F.lit("")))), "")
    return texts.join(chosen, "text_key", "left").select(
        "doc_id", F.when(F.col("chosen").isNull(), F.col("text")).otherwise(rebuilt).alias("text"), F.coalesce(F.size("chosen"), F.lit(0)).alias("n_replaced"))


def surrogate_report(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its personal data replaced."""
    return replace_personal_data(spark.read.parquet(f"{root}/documents.parquet"), key="corpus")

"""Fixed lookup data: party aliases, prefecture codes and the derived codes.

Lookups are literal maps, so Catalyst folds them into the projection and no
join or broadcast is needed. Callers may pass their own alias table.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from ballotframe.functions.text import ascii_digits, col_of

# Standard party name -> the labels that the published files use for it.
PARTY_ALIAS_GROUPS: dict[str, tuple[str, ...]] = {
    "自由民主党": ("自民", "自由民主", "自民党"),
    "立憲民主党": ("立民", "立憲"),
    "公明党": ("公明",),
    "日本維新の会": ("維新", "維新の会"),
    "日本共産党": ("共産", "共産党"),
    "国民民主党": ("国民", "国民民主"),
    "れいわ新選組": ("れいわ",),
    "社会民主党": ("社民", "社民党"),
    "NHK党": ("NHK党", "NHKから国民を守る党"),
    "無所属": ("無", "無所"),
}


def alias_table(groups: Mapping[str, tuple[str, ...]] = PARTY_ALIAS_GROUPS) -> dict[str, str]:
    """Flatten alias groups into alias -> standard name, rejecting conflicting aliases."""
    table: dict[str, str] = {}
    for standard, aliases in groups.items():
        for alias in aliases:
            if table.get(alias, standard) != standard:
                raise ValueError(f"alias {alias!r} maps to both {table[alias]!r} and {standard!r}")
            table[alias] = standard
    return table


PARTY_ALIASES = alias_table()

# Prefecture codes of JIS X 0401, by official name.
PREFECTURE_CODES = {
    "北海道": "01",
    "青森県": "02",
    "岩手県": "03",
    "宮城県": "04",
    "秋田県": "05",
    "山形県": "06",
    "福島県": "07",
    "茨城県": "08",
    "栃木県": "09",
    "群馬県": "10",
    "埼玉県": "11",
    "千葉県": "12",
    "東京都": "13",
    "神奈川県": "14",
    "新潟県": "15",
    "富山県": "16",
    "石川県": "17",
    "福井県": "18",
    "山梨県": "19",
    "長野県": "20",
    "岐阜県": "21",
    "静岡県": "22",
    "愛知県": "23",
    "三重県": "24",
    "滋賀県": "25",
    "京都府": "26",
    "大阪府": "27",
    "兵庫県": "28",
    "奈良県": "29",
    "和歌山県": "30",
    "鳥取県": "31",
    "島根県": "32",
    "岡山県": "33",
    "広島県": "34",
    "山口県": "35",
    "徳島県": "36",
    "香川県": "37",
    "愛媛県": "38",
    "高知県": "39",
    "福岡県": "40",
    "佐賀県": "41",
    "長崎県": "42",
    "熊本県": "43",
    "大分県": "44",
    "宮崎県": "45",
    "鹿児島県": "46",
    "沖縄県": "47",
}

# Suffixes of full prefecture names: 都, 道, 府 and 県.
PREFECTURE_SUFFIXES = ("都", "道", "府", "県")


def _literal_map(table: Mapping[str, str]) -> Column:
    return F.create_map(*[F.lit(x) for kv in sorted(table.items()) for x in kv])


def normalize_party(c: Column | str, aliases: Mapping[str, str] | None = None) -> Column:
    """Standard party name for an exact alias match; any other label passes through."""
    c = col_of(c)
    table = PARTY_ALIASES if aliases is None else dict(aliases)
    return F.coalesce(F.try_element_at(_literal_map(table), c), c)


def is_party_alias(c: Column | str, aliases: Mapping[str, str] | None = None) -> Column:
    table = PARTY_ALIASES if aliases is None else dict(aliases)
    return F.coalesce(col_of(c).isin(*sorted(table)), F.lit(False))


def complete_prefecture(c: Column | str) -> Column:
    """Complete a missing 都/道/府/県 suffix by the first rule that applies."""
    c = col_of(c)
    has_suffix = c.endswith(PREFECTURE_SUFFIXES[0])
    for suffix in PREFECTURE_SUFFIXES[1:]:
        has_suffix = has_suffix | c.endswith(suffix)
    return (
        F.when(c == "北海道", c)
        .when(c == "東京", F.lit("東京都"))
        .when(c.isin("京都", "大阪"), F.concat(c, F.lit("府")))
        .when(~has_suffix, F.concat(c, F.lit("県")))
        .otherwise(c)
    )


def prefecture_code(c: Column | str) -> Column:
    """Two-digit JIS code of a (possibly short) prefecture name; NULL when unknown."""
    return F.try_element_at(_literal_map(PREFECTURE_CODES), complete_prefecture(c))


def district_number(c: Column | str) -> Column:
    """The first run of digits directly followed by 区, padded to two digits, never cut."""
    digits = ascii_digits(F.regexp_extract(col_of(c), r"([0-9０-９]+)区", 1))
    return F.when(
        digits != "", F.lpad(digits, F.greatest(F.length(digits), F.lit(2)), F.lit("0"))
    )


def district_code(pref_code: Column | str, district: Column | str) -> Column:
    """Prefecture code, a hyphen and the padded district number: 13-01."""
    return F.concat(col_of(pref_code), F.lit("-"), district_number(district))

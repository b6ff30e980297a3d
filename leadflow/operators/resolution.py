"""Entity resolution: lead ids that are the same contact under different ids.

Two ids are linked when they share a whole phone number or an email address and their
contact names sound alike. A name and a company alone never link two leads: large
companies employ several people of one name. Nor does a phone alone: colleagues share
one. A lead without a name is linked by phone and email together, unless people of
different names share both. Groups are the connected components of the links. A key
shared by many leads links each of them to the smallest, so no pairs of ids are ever
produced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sources.scratch import Scratch
from .components import connected_components

MIN_PHONE_DIGITS = 7  # shorter digit strings are extensions or junk and only count together with an email
HOME_COUNTRY_CODE = "1"  # of numbers written without a country prefix


def phone_key(phone: Column, home_country_code: str = HOME_COUNTRY_CODE, min_digits: int = MIN_PHONE_DIGITS) -> Column:
    """All digits of the number, country code included; NULL for fewer than ``min_digits``.

    A leading ``+`` or ``00`` announces a country code; other numbers get the home one.
    """
    digits = F.regexp_replace(phone, r"[^0-9]", "")
    whole = (
        F.when(F.trim(phone).startswith("+"), digits)
        .when(digits.startswith("00"), F.substring(digits, 3, 100))
        .otherwise(F.concat(F.lit(home_country_code), digits))
    )
    return F.when(F.length(digits) >= min_digits, whole)


def email_key(email: Column) -> Column:
    """The whole address in lower case, inner spaces included; NULL without text on both sides of an @."""
    e = F.lower(F.btrim(email, F.lit(" \t\r\n")))
    return F.when(F.size(F.filter(F.split(e, "@"), lambda part: part.rlike(r"\S"))) > 1, e)


def name_sound(name: Column) -> Column:
    """The words of a name by sound, in any order; NULL without a letter."""
    words = F.filter(F.split(F.lower(name), r"[^\p{L}]+"), lambda w: w != "")
    return F.when(F.size(words) > 0, F.array_join(F.array_sort(F.transform(words, F.soundex)), " "))


def contact_keys(leads: DataFrame, home_country_code: str = HOME_COUNTRY_CODE) -> DataFrame:
    """(lead_id, sound, key): ids with a common key are the same contact if no two names under it sound different.

    The key is a phone or email with the name's sound, or phone and email together.
    """
    sound, phone, email = name_sound(F.col("contact_name")), F.col("phone"), email_key(F.col("email"))
    keys = F.array(
        F.concat(F.lit("phone:"), phone_key(phone, home_country_code), F.lit("|"), sound),
        F.concat(F.lit("email:"), email, F.lit("|"), sound),
        F.concat(F.lit("both:"), phone_key(phone, home_country_code, min_digits=1), F.lit("|"), email),
    )
    return leads.where(F.col("lead_id").isNotNull()).select("lead_id", sound.alias("sound"), F.explode(F.array_compact(keys)).alias("key"))


def near_duplicate_leads(leads: DataFrame, home_country_code: str = HOME_COUNTRY_CODE) -> DataFrame:
    """Groups of two or more lead ids that are the same contact: group_id, lead_id, group_size."""
    scratch = Scratch(leads.sparkSession, "near-duplicate-leads")
    keys = scratch.save(contact_keys(leads, home_country_code), "contact-keys")
    one_name = F.coalesce(F.min("sound") == F.max("sound"), F.lit(True)).alias("one_name")
    lowest = keys.groupBy("key").agg(F.min("lead_id").alias("lowest"), F.max("lead_id").alias("highest"), one_name).where("lowest < highest and one_name")
    groups = connected_components(keys.join(lowest, "key").select("lead_id", "lowest"), scratch)
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return groups.join(sizes, "component").select(F.col("component").alias("group_id"), F.col("node").alias("lead_id"), "group_size")

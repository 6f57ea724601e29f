"""Faults in student and teacher lines, found before the files are imported."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def roster_faults(tagged: DataFrame) -> DataFrame:
    """``(file, offset, fault, line)``: one row per line and fault.

    ``tagged`` are distinct lines with their fields ``_f`` and ``tag``, which is ``student`` (three
    fields), ``teacher`` (two) or NULL for lines to ignore. Faults are ``fields`` (too few), ``teacher``
    (a student's teacher is on no teacher line) and ``repeated`` (the first field is also that of another
    line of the same kind). Ids are compared as exact text.
    """
    kept = tagged.where("tag IS NOT NULL")
    enough = F.size("_f") >= F.when(F.col("tag") == "student", 3).otherwise(2)
    whole = kept.where(enough).select("file", "offset", "line", "tag", F.get("_f", 0).alias("id"), F.get("_f", 2).alias("teacher_id"))
    teachers = whole.where("tag = 'teacher'").select(F.col("id").alias("teacher_id")).distinct()
    repeated = whole.groupBy("tag", "id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    found = {
        "fields": kept.where(~enough),
        "teacher": whole.where("tag = 'student'").join(teachers, "teacher_id", "left_anti"),
        "repeated": whole.join(repeated, ["tag", "id"], "left_semi"),
    }
    parts = [lines.select("file", "offset", F.lit(fault).alias("fault"), "line") for fault, lines in found.items()]
    return parts[0].union(parts[1]).union(parts[2])

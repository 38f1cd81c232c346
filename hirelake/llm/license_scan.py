"""Licence notices in documents, by the Dice coefficient over word bigrams.

Runs of whole lines are normalised (letters and digits, lower case) and compared with licence
templates, so notices are found however they are wrapped. Two sets of a and b bigrams reach a
coefficient t only if the smaller has at least t / (2 - t) times the size of the larger, which rules
out most templates by size alone. It also means that a match holds at least that share of a
template's bigrams, so it can't lack all of the first few: only lines that hold one can begin a
notice, and most texts lack even the words for it. Only built-in Spark expressions run, and nothing is
shuffled.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, functions as F

#: Licence notices as they are commonly written, each with the licence's SPDX name.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("GPL-2.0", "This work is licensed under the GNU General Public License, version 2."),
    ("LGPL-3.0", "This work is licensed under the GNU Lesser General Public License, version 3."),
    ("BSD-3-Clause", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
)


def normalised(text: Column) -> Column:
    """Lower-case words of letters and digits, joined by single spaces."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def bigrams(words: Column) -> Column:
    """The distinct pairs of neighbours in an array of words."""
    return F.array_distinct(F.zip_with(F.slice(words, 1, F.greatest(F.size(words) - 1, F.lit(0))),
                                       F.slice(words, 2, F.greatest(F.size(words) - 1, F.lit(0))), lambda a, b: F.concat_ws(" ", a, b)))


def telling_words(pairs: list[str], least: int) -> set[str]:
    """Long words that together lie in ``least`` of the pairs or more."""
    chosen: set[str] = set()
    for word in sorted({w for p in pairs for w in p.split()}, key=lambda w: (-len(w), w)):
        if sum(not chosen.isdisjoint(p.split()) for p in pairs) >= least:
            break
        chosen.add(word)
    return chosen


def find_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8,
                  templates: tuple[tuple[str, str], ...] = TEMPLATES) -> DataFrame:
    """Notices that match a licence template: (id, line, last_line, license, dice), lines counted from 0.

    A notice is a line, or several that hold no more words after the first line than the longest
    template could match; lines without words don't count. From each line on, the run of the highest
    coefficient counts, the shortest of equals, with the first listed of equal templates. It is
    reported unless a better one overlaps it, or an equal one that begins earlier. Null and empty
    texts and single words match nothing; repeated rows give repeated results.
    """
    spark = docs.sparkSession
    known = spark.createDataFrame([(i, name, text) for i, (name, text) in enumerate(templates)], "i int, name string, text string")
    known = [(r.name, r.pairs) for r in known.select("i", "name", bigrams(F.split(normalised(F.col("text")), " ")).alias("pairs")).orderBy("i").collect()]
    ratio = threshold / (2 - threshold)
    longest, shortest = int(max(len(p) for _, p in known) / ratio + 1e-9) + 1, min(len(p) for _, p in known) * ratio
    enough = [len(p) - ceil(len(p) * ratio - 1e-9) + 1 for _, p in known]  # a match holds one of any so many pairs
    openings = "|".join(sorted({pair for (_, pairs), n in zip(known, enough) for pair in pairs[:n]}))
    needed = set().union(*[telling_words(pairs, n) for (_, pairs), n in zip(known, enough)])
    needed = sorted(w for w in needed if not any(v != w and v in w for v in needed))

    def dice(place: int, pairs: list[str], run: Column) -> Column:
        size = F.size(run["pairs"])
        score = 2 * F.size(F.array_intersect(run["pairs"], F.array(*map(F.lit, pairs)))) / (size + len(pairs))
        fits = size.between(len(pairs) * ratio - 1e-9, len(pairs) / ratio + 1e-9)
        return F.struct(F.when(fits, score).otherwise(0.0).alias("dice"), (-run["more"]).alias("fewer"), F.lit(-place).alias("place"))

    def best_from(line: Column, at: Column) -> Column:
        """The best match among the runs that begin at a line."""
        after = F.array_join(F.transform(F.slice("lines", at + 2, longest), lambda x: x["text"]), " \n")
        ends = F.transform(F.array(after), lambda all_: F.struct(all_.alias("all"), F.substring_index(all_, " ", longest).alias("near")))[0]
        # The last of the following lines is left out if the word limit cuts it.
        follow = F.transform(F.array(ends), lambda x: F.when(x["all"] == "", F.array().cast("array<string>")).otherwise(
            F.transform(F.array(F.split(x["near"], " \n")), lambda parts: F.slice(parts, 1, F.size(parts) - (F.length(x["near"]) < F.length(x["all"])).cast("int")))[0]))
        runs = F.flatten(F.transform(follow, lambda parts: F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.struct(
            n.alias("more"), F.split(F.concat_ws(" ", line["text"], F.slice(parts, 1, n)), " ").alias("words")))))
        paired = F.transform(F.filter(runs, lambda r: F.size(r["words"]) > shortest), lambda r: F.struct(r["more"].alias("more"), bigrams(r["words"]).alias("pairs")))
        nothing = F.struct(F.lit(-1.0).alias("dice"), F.lit(0).alias("fewer"), F.lit(0).alias("place"))
        return F.array_max(F.transform(paired, lambda r: F.greatest(*[dice(i, pairs, r) for i, (_, pairs) in enumerate(known)], nothing)))

    text = F.lower(F.col(text_col))
    hopeful = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), text.alias("lower")).where(
        " or ".join(f"contains(lower, '{w}')" for w in needed)).select("id", "text")
    lines = F.filter(F.transform(F.split("text", "\n"), lambda x, i: F.struct(i.alias("line"), normalised(x).alias("text"))), lambda x: x["text"] != "")
    # The first pair of a notice may reach into the next line.
    opens = lambda x, i: F.concat_ws(" ", x["text"], F.substring_index(F.get("lines", i + 1)["text"], " ", 1)).rlike(f"(?:^| )(?:{openings})(?: |$)")
    starts = F.transform("lines", lambda x, i: F.when(opens(x, i), F.struct(i.alias("at"), x["line"].alias("line"), best_from(x, i).alias("best"))))
    matches = F.filter("starts", lambda x: x["best"]["dice"] >= threshold)
    worth = lambda x: F.struct(x["best"]["dice"], -x["at"])
    overlap = lambda x, y: (x["at"] <= y["at"] - y["best"]["fewer"]) & (y["at"] <= x["at"] - x["best"]["fewer"])
    near = lambda i: F.slice("matches", F.greatest(i + 1 - longest, F.lit(1)), 2 * longest + 1)
    kept = F.filter("matches", lambda x, i: ~F.exists(near(i), lambda y: overlap(x, y) & (worth(y) > worth(x))))
    found = hopeful.select("id", lines.alias("lines")).select("id", "lines", starts.alias("starts")).select("id", "lines", matches.alias("matches"))
    found = found.select("id", F.explode_outer(F.transform(kept, lambda x: F.struct(
        x["line"].alias("line"), F.get("lines", x["at"] - x["best"]["fewer"])["line"].alias("last_line"), x["best"].alias("best")))).alias("m")).where("m is not null")
    names = F.array(*[F.lit(name) for name, _ in known])
    return found.select(F.col("id").alias(id_col), "m.line", "m.last_line", names[-F.col("m.best.place")].alias("license"), "m.best.dice")

"""Reading single snapshot files."""

import json

from viewlake.sources.files import scan_json_file, scan_json_inferred


def test_one_file_is_read_with_a_declared_or_an_inferred_schema(spark, workdir):
    path = f"{workdir}/views.json"
    with open(path, "w") as out:
        for repo, count in (("a/b", 3), ("c/d", None)):
            out.write(json.dumps({"repo": repo, "stats": {"count": count}, "extra": 1}) + "\n")
    declared = scan_json_file(spark, path)
    assert "extra" not in declared.columns and "utcisonow" in declared.columns
    assert sorted((r["repo"], r["stats"]["count"]) for r in declared.collect()) == [("a/b", 3), ("c/d", None)]
    inferred = scan_json_inferred(spark, path)
    assert sorted(inferred.columns) == ["extra", "repo", "stats"] and inferred.count() == 2

"""Run one job over a folder of tables and write its result as Parquet.

    python -m quill text_lines.unicode_word_counts /data/tables /data/out/word_counts
    spark-submit --py-files quill.zip -m quill messages.late_arrivals /data/tables /data/out/late

The job is ``<module>.<function>`` of ``quill.plans`` taking ``(spark, folder)``.
File jobs (``files.*``) read every file under the folder, or the ``--paths`` given,
and report paths relative to the folder.
"""

from __future__ import annotations

import argparse
import importlib

from quill.session import build_session
from quill.sources.paths import files_below


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m quill", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="plans module and function, e.g. text_lines.top_words")
    parser.add_argument("folder", help="folder holding <table>.parquet")
    parser.add_argument("output", help="where to write the result (Parquet)")
    parser.add_argument("--mode", default="errorifexists", help="write mode (overwrite, append, ...)")
    parser.add_argument("--paths", nargs="*", help="files for files.* jobs (default: all under folder)")
    args = parser.parse_args(argv)

    module_name, _, function_name = args.job.rpartition(".")
    module = importlib.import_module(f"quill.plans.{module_name}")
    job = getattr(module, function_name)
    spark = build_session(app_name=f"quill {args.job}")
    if module_name == "files":
        result = job(spark, args.paths or files_below(args.folder), root=args.folder)
    else:
        result = job(spark, args.folder)
    result.write.mode(args.mode).parquet(args.output)


if __name__ == "__main__":
    main()

"""Run corpus operators on Parquet data: ``python -m tablewright.llm COMMAND INPUT [...] --output FOLDER``."""

from tablewright.llm.cli import main

main()

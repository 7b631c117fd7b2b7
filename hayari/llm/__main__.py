"""`python -m hayari.llm JOB DATA_DIR` runs one operator on the documents in a directory."""

from hayari.cli import main
from hayari.jobs import discover_jobs
from hayari.llm import queries

if __name__ == "__main__":
    main(jobs=discover_jobs([queries]))

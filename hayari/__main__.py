"""Entry point for `python -m hayari` and for `spark-submit`."""

from hayari.cli import main

if __name__ == "__main__":
    main()

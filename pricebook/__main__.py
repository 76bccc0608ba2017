"""CLI entry point, run as ``python -m pricebook`` or as the ``spark-submit`` application file."""

from pricebook.cli import main

if __name__ == "__main__":
    main()

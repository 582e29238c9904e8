"""Entry point for ``python -m policyrisk`` and spark-submit."""

from policyrisk.cli import main

if __name__ == "__main__":
    main()

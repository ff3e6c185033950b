"""Entry point for `python -m flightmart` and spark-submit."""

from flightmart.cli import main

if __name__ == "__main__":
    main()

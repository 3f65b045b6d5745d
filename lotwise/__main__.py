"""Entry point for `python -m lotwise` and for spark-submit."""

from lotwise.cli import main

if __name__ == "__main__":
    main()

"""Entry point for `python -m stewardlake`."""

from stewardlake.cli import main

if __name__ == "__main__":
    main()

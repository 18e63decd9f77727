"""Entry point for `python -m gridlapse` and `spark-submit`."""

from gridlapse.cli import main

if __name__ == "__main__":
    main()

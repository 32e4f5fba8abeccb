"""Entry point for ``spark-submit``. Run with ``--help`` to list the available jobs."""

from shelfcast.cli import main

if __name__ == "__main__":
    main()

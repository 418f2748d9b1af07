"""CLI entry point. Run `python -m chatsieve`, or pass this file to spark-submit."""

from chatsieve.cli import main

main()

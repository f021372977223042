"""``python -m logweave <job> ...`` runs one of the command-line jobs."""

from .jobs import main

main()

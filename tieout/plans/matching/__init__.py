"""Jobs that match open items an exact key join cannot resolve."""

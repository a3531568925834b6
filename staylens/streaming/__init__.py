"""Structured Streaming jobs that keep the hotel table, the daily weather table, the marked stays
and the stay report current as messages and booking files arrive (see ``jobs``)."""

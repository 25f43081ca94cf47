"""DataFrame -> DataFrame operators: decoding, windows, bans, labels, activity."""

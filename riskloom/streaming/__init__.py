"""Day-by-day score histories (backfills) built from the batch plans."""

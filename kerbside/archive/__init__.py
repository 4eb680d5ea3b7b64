"""Query an archive of past batches through lazy views, or replay it into a lake."""

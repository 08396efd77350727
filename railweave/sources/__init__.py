"""Input readers, output writers and intermediate table storage."""

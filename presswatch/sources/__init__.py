"""Sources and sinks: feed tables, zipped feed archives, the publisher CSV and
the table layouts the jobs write."""

"""Writers for the raw archive, the topic, readings files and JDBC tables."""

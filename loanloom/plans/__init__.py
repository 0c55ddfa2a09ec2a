"""Full and incremental loads from source files through the raw and staging layers into the star schema."""

"""Product entity resolution for renames, id changes and typos that split a product's ranking."""

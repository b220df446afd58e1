FROM @cheapest_option(service_quotes, 0)

FROM @on_service_used(accepted_shipments)

-- Priced lines with the ways in which their components depart from the billable's contents. Needs billed.
packaged AS (
    SELECT
        *,
        (coalesce(len([c FOR c IN components IF c.kind = 'item']), 0)
            - coalesce(len([c FOR c IN contents IF c.kind = 'item']), 0))::INT AS item_difference,
        (coalesce(len([c FOR c IN components IF c.kind = 'service']), 0)
            - coalesce(len([c FOR c IN contents IF c.kind = 'service']), 0))::INT AS service_difference,
        coalesce(list_sum([
            len([part FOR part IN contents IF part.kind = held.kind AND part.code = held.code
                AND part.quantity IS DISTINCT FROM held.qty_displayed])
            FOR held IN components IF held.kind IN ('item', 'service')]), 0)::INT AS wrong_quantities
    FROM priced
)

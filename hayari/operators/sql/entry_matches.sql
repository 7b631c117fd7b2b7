-- The leftmost longest matches. Reads `texts` (row_id, dict, cleaned).
SELECT row_id, dict,
    unnest(list_reduce(hits, lambda taken, hit:
        if(hit[1].start >= taken[-1].stop, taken || hit, taken)), recursive := true)
FROM (
    SELECT row_id, dict,
        list([struct_pack(start, stop, surface, segmentation, pos)] ORDER BY start, stop DESC) hits
    FROM ({{entry_hits}})
    GROUP BY ALL
)
